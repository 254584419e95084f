"""Key paths and the folder tree: hand-written cases and properties."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from builders import log_rows
from logbeam.operators import keys, tree

CASES = {
    "a/b/f.csv": ("a/b/", "f.csv", 3, ["folder", "folder", "file"]),
    "a/dt%253D1/f.csv": ("a/dt%253D1/", "f.csv", 3, ["folder", "partition", "file"]),
    "a/dt=1/f.csv": ("a/dt=1/", "f.csv", 3, ["folder", "folder", "file"]),
    "a/v1.2/_SUCCESS": ("a/v1.2/", "_SUCCESS", 3, ["folder", "file", "folder"]),
    "a/b/": ("a/b/", "", 3, ["folder", "folder", "folder"]),
    "a/b/a": ("a/b/", "a", 3, ["folder", "folder", "folder"]),
    "-": ("", "-", 1, ["folder"]),
}


def test_key_parts_cases(spark):
    logs = log_rows(spark, [{"key": k} for k in CASES] + [{"key": "a/b/f.csv"}])
    got = {r.key: r for r in keys.key_parts(logs).collect()}
    assert len(got) == len(CASES)
    for key, (prefix, file, depth, _) in CASES.items():
        r = got[key]
        assert (r.prefix, r.file, r.depth, r.stop_pos, r.file_length) == (
            prefix, file, depth, len(prefix), len(file)
        )
        assert r.slash_file == ("/" + file if "/" in key and file else "")


def test_null_key_has_no_parts_and_no_edges(spark):
    logs = log_rows(spark, [{"key": None}, {"key": "x"}])
    parts = {r.key: r for r in keys.key_parts(logs).collect()}
    assert parts[None].prefix is None and parts[None].depth is None
    assert {r.key for r in tree.key_path_edges(logs).collect()} == {"x"}


def test_edge_types_and_leaves(spark):
    logs = log_rows(spark, [{"key": k} for k in CASES])
    edges = tree.key_path_edges(logs)
    by_key: dict = {}
    for r in edges.collect():
        by_key.setdefault(r.key, []).append(r)
    for key, (_, _, depth, types) in CASES.items():
        rows = sorted(by_key[key], key=lambda r: r.level)
        assert [r.type for r in rows] == types
        assert [r.level for r in rows] == list(range(1, depth + 1))
        assert rows[0].parent is None
    leaves = {r.key: r for r in tree.tree_files(edges).collect()}
    assert leaves["a/b/a"].parent == "b" and leaves["a/b/a"].object == "a"
    assert len(leaves) == len(CASES)
    part = {r.key for r in tree.partitioned_files(edges).collect()}
    assert part == {"a/dt=1/f.csv"}


def test_names_merge_across_parents(spark):
    logs = log_rows(spark, [{"key": "a/x/1.csv"}, {"key": "b/x/2.csv"}])
    rels = tree.relationships(tree.key_path_edges(logs))
    counts = {r.parent: r.file_count for r in tree.files_per_parent(rels).collect()}
    assert counts == {None: 0, "a": 0, "b": 0, "x": 2}
    stages = [r.stage for r in tree.tree_entities(rels).collect()]
    assert stages.count(None) == 1 and len(stages) == 6


def test_root_distance_takes_shortest_route(spark):
    # "b" occurs at level 3 under c but also at level 2 under a.
    logs = log_rows(spark, [{"key": "c/d/b/z.csv"}, {"key": "a/b"}, {"key": "q/q/q"}])
    dist = {r.object: r.distance for r in tree.node_root_distance(tree.key_path_edges(logs)).collect()}
    assert dist == {"c": 1, "a": 1, "q": 1, "d": 2, "b": 2, "z.csv": 3}


def test_folder_catalog_rolls_up(spark):
    logs = log_rows(spark, [{"key": "a/b/1.csv"}, {"key": "a/b/1.csv"}, {"key": "a/c/2.csv"}])
    cat = {r.path: r for r in tree.folder_catalog(logs).collect()}
    assert cat["a"].keys_below == 2 and cat["a"].requests == 3 and cat["a"].parent_path is None
    assert cat["a/b"].requests == 2 and cat["a/b"].parent_path == "a"
    assert cat["a/b/1.csv"].node_type == "file" and cat["a/b/1.csv"].level == 3


def test_levels_and_zone_filters(spark):
    logs = log_rows(
        spark,
        [
            {"key": "lake/curated/db/area/t1/f.parquet"},
            {"key": "lake/Curated/db/area/t1/f.parquet"},
            {"key": "lake/config/db/area/x"},
            {"key": "readme.txt"},
        ],
    )
    lv = {r.key: r for r in keys.key_levels_table(logs).collect()}
    assert lv["readme.txt"].level_1 == "readme.txt" and lv["readme.txt"].level_2 is None
    assert {r.key for r in keys.zone_keys(logs, "curated").collect()} == {"lake/curated/db/area/t1/f.parquet"}
    areas = {tuple(r) for r in keys.storage_areas(logs, ["config"]).collect()}
    assert areas == {("lake", "curated", "db", "area"), ("lake", "Curated", "db", "area")}


keys_strategy = st.text(alphabet=st.sampled_from(list("ab./=%25")), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(keys_strategy, min_size=1, max_size=6))
def test_prefix_plus_file_is_key_and_depth_edges(spark, sample):
    logs = log_rows(spark, [{"key": k} for k in sample])
    for r in keys.key_parts(logs).collect():
        assert r.prefix + r.file == r.key
        assert r.depth == r.key.count("/") + 1
    per_key: dict = {}
    for r in tree.key_path_edges(logs).collect():
        per_key[r.key] = per_key.get(r.key, 0) + 1
    assert per_key == {k: k.count("/") + 1 for k in set(sample)}


def test_table_paths_keep_shallow_keys(spark):
    logs = log_rows(
        spark,
        [
            {"ts": "2026-10-30 01:00:00", "key": "readme.txt"},
            {"ts": "2026-10-30 02:00:00", "key": "s/z/src/f/" + "t" * 60 + "/x"},
            {"ts": "2026-10-30 03:00:00", "key": "s/z/src/f/tab/x"},
            {"ts": "2026-11-01 03:00:00", "key": "other/day"},
        ],
    )
    got = {tuple(r) for r in keys.table_paths(logs, ["2026-10-30"], 50).collect()}
    assert got == {("readme.txt", "", "", "", "", 0), ("s", "z", "src", "f", "tab", 3)}
