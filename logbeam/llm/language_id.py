"""Language identification with string kernels.

Two texts are alike if they hold the same runs of 1 to 4 bytes, however
often (a blended-spectrum presence kernel, scaled by both texts' sizes).
Nyström landmarks stand for the training texts, and one ridge regression per
language learns on the landmarks' kernel values.  As the kernel is a product of
presence vectors, landmarks and regressions fold into one weight per run and
language, so a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logbeam.llm.words import bound_batches

#: Runs of each length are hashed into this many slots.
SLOTS = 1 << 13
LENGTHS = 4
UNDETERMINED = "und"


def presence(text: str) -> np.ndarray:
    """Which slots the runs of 1 to 4 bytes of a text fall into, as 0 and 1."""
    data = np.frombuffer(f" {text} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    found = np.zeros(SLOTS * LENGTHS, np.uint8)
    runs = data
    for length in range(LENGTHS):
        if length:
            runs = (runs[:-1] << np.uint32(8)) | data[length:]
        found[((runs * np.uint32(2654435761)) >> np.uint32(19)) + np.uint32(SLOTS * length)] = 1
    return found


@dataclass(frozen=True)
class LanguageModel:
    """Languages and, for each, a weight per slot and a base value.

    `least` is a score that all texts of these languages exceed, if they have some words.
    """

    languages: list[str]
    weights: np.ndarray
    base: np.ndarray
    least: float = 0.0

    def scores(self, found: np.ndarray) -> np.ndarray:
        """Regression values of texts (rows of presence) for every language."""
        found = found.astype(np.float32)
        return found @ self.weights / np.sqrt(found.sum(axis=1, keepdims=True)) + self.base


def fit_model(found: np.ndarray, labels: np.ndarray, landmarks: int = 160, ridge: float = 0.1) -> LanguageModel:
    """Ridge regressions for each label over the kernel values of evenly spaced landmarks."""
    languages = sorted(set(labels))
    size = np.sqrt(found.sum(axis=1, dtype=np.float64))
    chosen = np.unique(np.linspace(0, len(found) - 1, landmarks).astype(int))
    marks = found[chosen].astype(np.float32) / size[chosen, None].astype(np.float32)
    blocks = [found[i : i + 256].astype(np.float32) @ marks.T for i in range(0, len(found), 256)]
    kernel = np.concatenate(blocks).astype(np.float64) / size[:, None]
    values, vectors = np.linalg.eigh(kernel[chosen])
    root = vectors / np.sqrt(np.maximum(values, 1e-8))
    features = kernel @ root
    target = (labels[:, None] == np.array(languages)[None, :]).astype(np.float64)
    centre, base = features.mean(axis=0), target.mean(axis=0)
    spread = features - centre
    solved = np.linalg.solve(spread.T @ spread + ridge * np.eye(len(chosen)), spread.T @ (target - base))
    weights = marks.T @ (root @ solved).astype(np.float32)
    model = LanguageModel(languages, weights, (base - centre @ solved).astype(np.float32))
    lowest = min(float(model.scores(found[i : i + 256]).max(axis=1).min()) for i in range(0, len(found), 256))
    return replace(model, least=0.8 * lowest)


def train_language_model(
    labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", texts_per_language: int = 400
) -> LanguageModel | None:
    """Fit on about `texts_per_language` labelled texts of each language, picked by hash.

    Rows with a null text or language are left out.  None if no row is left.
    Tasks turn whole texts into presence vectors, of a kilobyte or four each; only these reach
    the driver.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, texts_per_language / n)]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < share).select(F.lower("text").alias("text"), "lang", draw.alias("draw"))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.packbits(presence(t)).tobytes() for t in batch["text"]]
            yield pd.DataFrame({"lang": batch["lang"], "draw": batch["draw"], "found": found})

    known = sample.mapInPandas(describe, "lang string, draw double, found binary").toPandas()
    # equal texts have equal draws: one of each is enough, and copies can't crowd out others
    known = known.drop_duplicates(["lang", "draw"]).sort_values(["draw", "lang"])
    if known.empty:
        return None
    found = np.unpackbits(np.frombuffer(b"".join(known["found"]), np.uint8).reshape(len(known), -1), axis=1)
    return fit_model(found, known["lang"].to_numpy(str))


def identify_language(docs: DataFrame, model: LanguageModel | None, text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1), replacing columns of those names.

    The whole text is scored.  A null text, one without any letter, and every
    text if there is no model get `und` and a score of 0.  Equal texts get equal
    results; other columns pass through unchanged.
    """
    kept = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    if model is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = shared.value
        names = np.array(learned.languages, object)
        for batch in texts:
            best, score = np.zeros(len(batch), int), np.zeros(len(batch))
            for i in range(0, len(batch), 128):
                part = batch.iloc[i : i + 128]
                values = learned.scores(np.stack([presence(t or "") for t in part]))
                best[i : i + 128], score[i : i + 128] = values.argmax(axis=1), values.max(axis=1)
            yield pd.DataFrame({"lang_pred": names[best], "score": np.clip(score, 0.0, 1.0)})

    has_letter = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    found = docs.select(*kept, has_letter.alias("has_letter__"), predict(F.lower(F.col(text_col))).alias("found__"))
    return found.select(
        *kept,
        F.when(F.col("has_letter__"), F.col("found__.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("has_letter__"), F.col("found__.score")).otherwise(0.0).alias("score"),
    )


def held_out(id_col: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a row belongs to the share kept away from training; false for a null id."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))
