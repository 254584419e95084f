"""The folder tree implied by object keys.

Each distinct key is split on '/' and every segment becomes an edge from
the segment before it (the root, NULL, for the first).  Keys are
deduplicated before the explode, so a hot key yields its edges once.
Node names are typed by a heuristic: ``file`` if the name has a dot,
``partition`` for ``%25``-encoded ``name=value`` folders, else ``folder``.

Two views of the tree exist: by name (as the edge list is usually
queried, same-named folders under different parents merge) and by full
path (:func:`folder_catalog`), where every node is distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logbeam.functions import keys as K
from logbeam.operators.keys import distinct_keys
from logbeam.session import ensure_checkpoint_dir


def path_pairs(df: DataFrame) -> DataFrame:
    """Add ``pairs``: each segment paired with the one before it.

    ``a/b`` gives ``[(NULL, a), (a, b)]``; built with ``transform`` so no
    Python runs per row.
    """
    parts = K.segments(F.col("key"))
    pairs = F.transform(
        parts,
        lambda x, i: F.struct(F.get(parts, i - 1).alias("parent"), x.alias("object")),
    )
    return df.withColumn("pairs", pairs)


def path_edges(df: DataFrame) -> DataFrame:
    """One row per key and segment: key, level (1-based), depth, file, parent, object."""
    key = F.col("key")
    return (
        path_pairs(df)
        .select(
            "key",
            K.depth(key).cast("int").alias("depth"),
            K.leaf(key).alias("file"),
            F.posexplode("pairs").alias("pos", "pair"),
        )
        .select(
            "key",
            (F.col("pos") + 1).cast("int").alias("level"),
            "depth",
            "file",
            F.col("pair.parent").alias("parent"),
            F.col("pair.object").alias("object"),
        )
    )


def classify_nodes(edges: DataFrame) -> DataFrame:
    """Add ``type`` (file, partition or folder) of each edge's object."""
    return edges.withColumn("type", K.node_type(F.col("object")))


def key_path_edges(logs: DataFrame) -> DataFrame:
    """Typed edges of every distinct key: a key of depth d has d edges."""
    return (
        distinct_keys(logs)
        .where(F.col("key").isNotNull())
        .transform(path_edges)
        .transform(classify_nodes)
        .select("key", "level", "depth", "file", "parent", "object", "type")
    )


def relationships(edges: DataFrame) -> DataFrame:
    """Distinct (parent, object, type) over all edges, NULL root included."""
    return edges.select("parent", "object", "type").distinct()


def relationship_count(rels: DataFrame) -> DataFrame:
    """Number of relationships, as one row."""
    return rels.agg(F.count(F.lit(1)).alias("relationships"))


def files_per_parent(rels: DataFrame) -> DataFrame:
    """Per parent name (NULL root included), its children typed ``file``; zero kept."""
    return rels.groupBy("parent").agg(
        F.count_if(F.col("type") == F.lit("file")).alias("file_count")
    )


def tree_files(df: DataFrame) -> DataFrame:
    """The leaf edge of every distinct key: key, parent, object and file (object equals file).

    Leaf and parent are read off the key itself, so no other edge is built.
    """
    parts = K.segments(F.col("key"))
    return (
        distinct_keys(df)
        .where(F.col("key").isNotNull())
        .select(
            "key",
            F.get(parts, F.size(parts) - 2).alias("parent"),
            K.leaf(F.col("key")).alias("object"),
            K.leaf(F.col("key")).alias("file"),
        )
    )


def partitioned_files(df: DataFrame) -> DataFrame:
    """Leaf edges whose parent is a ``name=value`` folder with a literal '='."""
    return tree_files(df).where(F.col("parent").contains("="))


def tree_folders(edges: DataFrame) -> DataFrame:
    """Every non-leaf edge: key, level, parent, object and file."""
    return edges.where(F.col("level") < F.col("depth")).select("key", "level", "parent", "object", "file")


def distinct_folders(edges: DataFrame) -> DataFrame:
    """Distinct names used above a leaf anywhere, as ``folder``."""
    return tree_folders(edges).select(F.col("object").alias("folder")).distinct()


def tree_entities(rels: DataFrame) -> DataFrame:
    """All parent and child names once each, as ``stage``; the NULL root once."""
    parents = rels.select(F.col("parent").alias("stage"))
    children = rels.select(F.col("object").alias("stage"))
    return parents.union(children).distinct()


def node_root_distance(edges: DataFrame, max_rounds: int = 100_000) -> DataFrame:
    """Fewest parent steps from the root to each name of the name-identified tree.

    ``edges`` are the typed key edges of :func:`key_path_edges`.  A name at
    level ``i`` of some key is reachable in ``i`` steps along that key, so
    every name starts at its smallest level - an upper bound found in one
    aggregate.  Then the bounds are relaxed along the name edges
    (``d(child) <= d(parent) + 1``) until no bound improves.  Only names
    that gain a shortcut through a same-named folder elsewhere need more
    than one round, so the loop runs a few times rather than once per tree
    level.  Each round's distances are checkpointed to the shared
    checkpoint folder, which keeps every round's plan the same size.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    links = (
        edges.where(F.col("parent").isNotNull())
        .select("parent", "object")
        .distinct()
        .checkpoint()
    )
    dist = (
        edges.groupBy("object").agg(F.min("level").cast("int").alias("distance")).checkpoint()
    )
    for _ in range(max_rounds):
        via_parent = (
            links.join(dist.withColumnRenamed("object", "parent"), "parent")
            .groupBy("object")
            .agg((F.min("distance") + 1).alias("via_parent"))
        )
        relaxed = (
            dist.join(via_parent, "object", "left")
            .select(
                "object",
                F.least("distance", "via_parent").cast("int").alias("distance"),
                F.coalesce(F.col("via_parent") < F.col("distance"), F.lit(False)).alias("improved"),
            )
            .checkpoint()
        )
        dist = relaxed.select("object", "distance")
        if relaxed.where("improved").isEmpty():
            return dist
    raise RuntimeError(f"distances still improve after {max_rounds} rounds")


def folder_catalog(logs: DataFrame) -> DataFrame:
    """Folder, partition and file nodes identified by full path, with roll-ups.

    Each node is the first ``level`` segments of a key joined by '/'.  Per
    node: its name, level, type, parent path, the number of distinct keys
    below it (itself included) and the number of requests for those keys.
    Requests are counted per key first, and only the path is shuffled: it
    implies the node's name, level and parent.
    """
    per_key = logs.groupBy("key").agg(F.count(F.lit(1)).alias("key_requests"))
    parts = K.segments(F.col("key"))
    paths = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, 1, i + 1), "/"))
    path = F.col("path")
    above = K.prefix(path)
    return (
        per_key.where(F.col("key").isNotNull())
        .select(F.explode(paths).alias("path"), "key_requests")
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("keys_below"),
            F.sum("key_requests").alias("requests"),
        )
        .select(
            "path",
            K.leaf(path).alias("name"),
            K.depth(path).cast("int").alias("level"),
            K.node_type(K.leaf(path)).alias("node_type"),
            F.when(above != "", F.substr(path, F.lit(1), F.length(above) - 1)).alias("parent_path"),
            "keys_below",
            "requests",
        )
    )


def hierarchy_shapes(logs: DataFrame) -> DataFrame:
    """Node-type sequences (e.g. ``folder/folder/partition/file``) per top-level prefix.

    Per (top segment, signature): depth, distinct keys and requests.
    """
    per_key = logs.groupBy("key").agg(F.count(F.lit(1)).alias("key_requests"))
    parts = K.segments(F.col("key"))
    signature = F.array_join(F.transform(parts, lambda name: K.node_type(name)), "/")
    return (
        per_key.where(F.col("key").isNotNull())
        .select(
            F.get(parts, 0).alias("top"),
            signature.alias("signature"),
            K.depth(F.col("key")).cast("int").alias("depth"),
            "key_requests",
        )
        .groupBy("top", "signature", "depth")
        .agg(F.count(F.lit(1)).alias("distinct_keys"), F.sum("key_requests").alias("requests"))
    )
