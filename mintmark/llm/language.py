"""Language identification using multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts in one aggregation. The model is a broadcast matrix of
log-probabilities; each batch of texts is scored by multiplying its sparse count matrix by the model matrix.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, col, exists

from mintmark.llm.arrays import find_equal_runs
from mintmark.llm.corpus import text_bytes
from mintmark.llm.tasks import batch_by_weight, map_batches, prepare_session, iter_rows

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 16
# Together with FEATURE_BITS, this caps the broadcast matrix at 64 MB.
MAX_LANGUAGES = 256
# Naive Bayes is overconfident on long texts. Cap the effective n-gram count so that mixed-language texts score lower.
EVIDENCE_NGRAMS = 64
CHARACTERS_AT_ONCE = 1 << 20
PRODUCTS_PER_BATCH = 1 << 18

# 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

type SparseCounts = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: str) -> SparseCounts:
    """Count hashed n-grams in the lowercased text. Very long texts are chunked, so a feature may appear once per chunk."""
    padded, chunk_counts = f" {text.lower()} ", []
    for offset in range(0, len(padded), CHARACTERS_AT_ONCE):
        chunk = padded[offset : offset + CHARACTERS_AT_ONCE + MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.encode("utf-32-le"), np.uint32)
        ngram_hashes = [code_points * _HASH_MULTIPLIER]
        for shift in range(1, MAX_NGRAM_LENGTH):
            ngram_hashes.append(
                (ngram_hashes[-1][:-1] + code_points[shift:]) * _HASH_MULTIPLIER
            )
        features = np.concatenate(
            [hashes[:CHARACTERS_AT_ONCE] for hashes in ngram_hashes]
        ) >> np.uint32(32 - FEATURE_BITS)
        features.sort()
        starts, counts = find_equal_runs(features)
        chunk_counts.append((features[starts], counts))
    return (
        chunk_counts[0]
        if len(chunk_counts) == 1
        else tuple(map(np.concatenate, zip(*chunk_counts)))
    )


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    """One row per language, one column per feature."""

    def classify(self, batch: Sequence[SparseCounts]) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the most likely language for each text, and its tempered posterior probability."""
        features, counts = (np.concatenate(column) for column in zip(*batch))
        offsets = np.cumsum([0, *(len(doc_features) for doc_features, _ in batch[:-1])])
        products = self.log_probabilities.take(features, axis=1) * counts
        log_joint = (
            np.add.reduceat(products, offsets, axis=1) + self.log_priors[:, None]
        )
        tempered_logits = (log_joint - log_joint.max(axis=0)) * np.minimum(
            1, EVIDENCE_NGRAMS / np.add.reduceat(counts, offsets)
        )
        return log_joint.argmax(axis=0), 1 / np.exp(tempered_logits).sum(axis=0)


def train_language_model(docs: DataFrame, smoothing: float = 0.1) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, without deduplicating.

    Rows with null or empty text contribute only to their language's prior. With no labelled rows, the model has no
    languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    labelled = docs.where("lang IS NOT NULL").select(
        col("lang").cast("string"), text_bytes()
    )
    doc_counts = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"The column lang has more than {MAX_LANGUAGES} values.")
    language_to_index = {language: index for index, language in enumerate(doc_counts)}

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        counts_by_language = defaultdict(lambda: np.zeros(1 << FEATURE_BITS, np.int64))
        for language, text in iter_rows(batches):
            if text:
                np.add.at(
                    counts_by_language[language_to_index[language]],
                    *count_ngrams(text.decode(errors="replace")),
                )
        for index, feature_counts in counts_by_language.items():
            features = np.flatnonzero(feature_counts)
            yield (index << FEATURE_BITS) + features, feature_counts[features]

    cell_counts = (
        map_batches(labelled, count_features, "cell long, seen long")
        .groupBy("cell")
        .sum("seen")
        .toArrow()
    )
    counts = np.full((len(doc_counts), 1 << FEATURE_BITS), smoothing)
    counts.ravel()[cell_counts[0].to_numpy()] += cell_counts[1].to_numpy()
    priors = np.array(list(doc_counts.values()), float)
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return LanguageModel(
        list(doc_counts),
        np.log(priors / max(priors.sum(), 1)),
        np.log(probabilities, dtype=np.float32),
    )


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    """Build a struct column of ``lang_pred`` and ``score``, predicted from the ``text`` column."""
    prepare_session(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages = broadcast_model.value.languages
        label_indices = np.full(len(texts), len(languages))
        scores = np.zeros(len(texts))
        decoded = enumerate(
            raw_text.as_py().decode(errors="replace") for raw_text in texts
        )
        ngram_counts = (
            (row_index, count_ngrams(text))
            for row_index, text in decoded
            if languages and any(map(str.isalpha, text))
        )
        for indexed_batch in batch_by_weight(
            ngram_counts,
            lambda item: len(item[1][0]) * len(languages),
            PRODUCTS_PER_BATCH,
        ):
            row_indices, batch = map(list, zip(*indexed_batch))
            label_indices[row_indices], scores[row_indices] = (
                broadcast_model.value.classify(batch)
            )
        labels = pa.array([*languages, UNDETERMINED]).take(label_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    return predict(text_bytes())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1 to every row, based only on its full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the language whose name sorts first. Existing ``lang_pred`` and ``score`` columns are overwritten. Empty
    input gives empty output.
    """
    predicted = docs.withColumn(
        "lang_pred", _build_prediction_column(docs.sparkSession, model)
    )
    return predicted.withColumns(
        {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.6,
) -> DataFrame:
    """Keep the rows that ``identify_languages`` assigns to one of ``languages`` with a score of at least ``min_score``.

    Rows are returned unchanged. By default, all of the model's languages are allowed. If the model has no languages,
    only texts without letters are dropped.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    allowed_languages = model.languages if languages is None else list(languages)
    prediction = array(_build_prediction_column(docs.sparkSession, model))
    return docs.where(
        exists(
            prediction,
            lambda pred: pred["lang_pred"].isin(allowed_languages)
            & (pred["score"] >= min_score),
        )
    )
