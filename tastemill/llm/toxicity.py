"""Toxic span tagging with a conditional random field (CRF), and document scoring from its marginals."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.llm.crf import FEATURE_BITS, SequenceBatch, Crf, fit_crf
from tastemill.llm.fitting import (
    fit_logistic,
    sample_labelled_docs,
    sigmoid,
    smooth_labels,
)
from tastemill.llm.frames import map_texts
from tastemill.llm.words import Words, to_list_array, mix64, text_batch_slices
from tastemill.operators.arrays import pickle_module_by_value
from tastemill.sources.scratch import materialize

BATCH_BYTES = 1 << 16
# Byte lengths of the word prefixes used to approximate stems.
STEM_BYTES = (4, 5)
# A cue (a word or stem) can label tokens as toxic only if at least this fraction of documents containing it are toxic.
CUE_PRECISION = 0.9
# A cue must also occur in at least two toxic documents, or at least this many times in one.
MIN_LONE_USES = 3
# MinHash (bottom-k) sketch size. Documents whose sketches overlap are near-duplicates and count once in cue statistics.
WITNESS_HASHES = 4

_NUM_CUES = 1 + len(STEM_BYTES)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and the logistic ``calibration`` weights that map a document's marginals to a probability."""

    crf: Crf
    calibration: np.ndarray

    def tag(self, texts: pa.Array) -> pa.Array:
        """Return each text's score and its spans of consecutive words with a toxicity marginal above 0.5."""
        words = Words.normalised(texts)
        sequences = _extract_features(words)
        marginals = self.crf.marginals(sequences)
        in_span = marginals > 0.5
        continues_span = in_span & np.roll(in_span, 1) & ~sequences.opens
        first_words = np.flatnonzero(in_span & ~continues_span)
        last_words = np.flatnonzero(in_span & ~np.roll(continues_span, -1))
        offsets = words.code_points(
            np.stack([words.starts[first_words], words.ends[last_words]])
        ).astype(np.int32)
        spans = to_list_array(
            np.searchsorted(first_words, words.bounds),
            pa.StructArray.from_arrays(offsets, ["start", "end"]),
        )
        scores = sigmoid(
            _calibration_features(marginals, words.counts) @ self.calibration
        ).round(9)
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 10_000,
    max_bytes: int = 20 << 20,
    seed: int = 0,
):
    """Fit a `ToxicityModel` on ``docs(doc_id, text)`` and ``labels(doc_id, label)``.

    Training uses a sample of at most ``max_docs`` untruncated labelled texts totalling at most ``max_bytes``; see
    `sample_labelled_docs` for null and duplicate handling. Without labels, every score is 0.5.

    If ``labels`` also has ``spans`` in the `score_toxicity` format, the words they overlap are labelled toxic.
    Otherwise, a word in a toxic document is labelled toxic if it or its stem rarely occurs in non-toxic documents.
    """
    sample = _collect_sample(docs, labels, max_docs, max_bytes)
    texts = sample["text"].combine_chunks()
    is_toxic = sample["label"].to_numpy() == 1
    seen_hashes: set[int] = set()
    chunks = list(text_batch_slices(texts, BATCH_BYTES))
    batches = [
        _Batch.of(texts[chunk], is_toxic[chunk], seen_hashes) for chunk in chunks
    ]
    if "spans" in sample.column_names:
        tags = [
            _words_in_spans(texts[chunk], sample["spans"][chunk].to_pylist())
            for chunk in chunks
        ]
    else:
        cues = _select_toxic_cues(batches)
        tags = [batch.token_labels(cues) for batch in batches]
    crf = fit_crf(
        [(batch.chains, batch_tags) for batch, batch_tags in zip(batches, tags)], seed
    )
    features = [
        _calibration_features(crf.marginals(batch.chains), batch.counts)
        for batch in batches
    ]
    return ToxicityModel(
        crf,
        fit_logistic(
            np.concatenate([np.zeros((0, 3)), *features]),
            smooth_labels(is_toxic),
            ridge=0.1,
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and its toxic ``spans``, without a shuffle.

    Spans have ``start`` and ``end`` (exclusive) offsets in code points. A null or empty text gets no spans and the
    baseline score. Long texts are not truncated. All rows are kept, including duplicates, and identical texts get
    identical results. Other columns pass through, except that ``score`` and ``spans`` are overwritten. Empty input
    gives empty output.
    """
    # The weight table has a fixed size, so it is safe to broadcast.
    crf_broadcast = docs.sparkSession.sparkContext.broadcast(vars(model.crf))
    calibration = model.calibration
    result_type = "score double, spans array<struct<start: int, end: int>>"
    tagged = map_texts(
        F.col("text"),
        lambda texts: ToxicityModel(Crf(**crf_broadcast.value), calibration).tag(texts),
        result_type,
    )
    return docs.withColumns({"score": tagged["score"], "spans": tagged["spans"]})


def _collect_sample(
    docs: DataFrame, labels: DataFrame, max_docs: int, max_bytes: int
) -> pa.Table:
    sample = sample_labelled_docs(docs, labels, max_docs).withColumn(
        "bytes", F.octet_length("text")
    )
    sample = materialize(sample.filter(F.col("bytes") <= max_bytes))
    cumulative_bytes = sample.selectExpr(
        "doc_id", "sum(bytes) OVER (ORDER BY draw, doc_id) AS filled"
    )
    capped_sample = sample.join(
        F.broadcast(cumulative_bytes.filter(F.col("filled") <= max_bytes)), "doc_id"
    )
    if dict(labels.dtypes).get("spans", "").startswith("array<struct"):
        span_labels = labels.groupBy("doc_id").agg(
            F.flatten(F.collect_set("spans")).alias("spans")
        )
        capped_sample = capped_sample.join(span_labels, "doc_id")
    return capped_sample.toArrow().sort_by(
        [("draw", "ascending"), ("doc_id", "ascending")]
    )


def _words_in_spans(texts: pa.Array, spans: list[list[dict]]) -> np.ndarray:
    words = Words.normalised(texts)
    starts, ends = words.code_points(np.stack([words.starts, words.ends]))
    in_span = np.zeros(len(words), bool)
    for doc_slice, doc_spans in zip(map(slice, words.bounds, words.bounds[1:]), spans):
        for span in doc_spans:
            in_span[doc_slice] |= (starts[doc_slice] < span["end"]) & (
                ends[doc_slice] > span["start"]
            )
    return in_span


def _extract_features(words: Words) -> SequenceBatch:
    """Return each word's hashed features: its cues first, then its suffix and its bigram with the previous word."""
    is_first_word = words.opens_text()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    stems = [
        words.short_hashes(words.starts, np.minimum(lengths, size), size)
        for size in STEM_BYTES
    ]
    suffix_lengths = np.minimum(lengths, STEM_BYTES[0])
    suffixes = words.short_hashes(words.ends - suffix_lengths, suffix_lengths, -1)
    bigrams = mix64(np.roll(hashes, 1) * ~is_first_word) + hashes
    features = np.empty((_NUM_CUES + 2, len(words)), np.int32)
    for row, values in enumerate([hashes, *stems, suffixes, bigrams]):
        features[row] = values >> (64 - FEATURE_BITS)
    return SequenceBatch(features, is_first_word)


def _calibration_features(marginals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return per-document features: intercept, log-odds of the maximum marginal, log1p of the expected toxic word count."""
    doc_indices = np.repeat(np.arange(len(counts)), counts)
    max_prob = np.zeros(len(counts))
    np.maximum.at(max_prob, doc_indices, marginals)
    expected_count = np.bincount(doc_indices, marginals, len(counts))
    max_prob = np.clip(max_prob, 1e-4, 1 - 1e-4)
    return np.column_stack(
        [
            np.ones(len(counts)),
            np.log(max_prob / (1 - max_prob)),
            np.log1p(expected_count),
        ]
    )


@dataclass(frozen=True)
class _Batch:
    """A batch of labelled documents. ``witness`` flags those that are not near-duplicates of an earlier document."""

    chains: SequenceBatch
    counts: np.ndarray
    toxic: np.ndarray
    witness: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, is_toxic: np.ndarray, seen_hashes: set[int]
    ) -> "_Batch":
        words = Words.normalised(texts)
        shingles, offsets = words.ngrams(5, keep_short=True)
        is_first_occurrence = np.zeros(len(texts), bool)
        for doc_index, doc_shingles in enumerate(np.split(shingles, offsets[1:-1])):
            min_hashes = np.sort(doc_shingles)[:WITNESS_HASHES].tolist()
            is_first_occurrence[doc_index] = seen_hashes.isdisjoint(min_hashes)
            seen_hashes.update(min_hashes)
        return cls(
            _extract_features(words), words.counts, is_toxic, is_first_occurrence
        )

    def witnesses(self) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield each document's distinct cues, their counts and its label, skipping near-duplicates."""
        cues_per_doc = np.split(
            self.chains.features[:_NUM_CUES], np.cumsum(self.counts)[:-1], axis=1
        )
        for doc_index in np.flatnonzero(self.witness):
            yield *np.unique(cues_per_doc[doc_index], return_counts=True), self.toxic[
                doc_index
            ]

    def token_labels(self, toxic_cues: np.ndarray) -> np.ndarray:
        return toxic_cues[self.chains.features[:_NUM_CUES]].any(axis=0) & np.repeat(
            self.toxic, self.counts
        )


def _select_toxic_cues(batches: list[_Batch]) -> np.ndarray:
    """Return a mask of the hashed cues that indicate toxic words.

    First select the high-precision cues that are too frequent to be due to chance. Then apply greedy set cover,
    repeatedly adding the high-precision cue that occurs in the most uncovered toxic documents.
    """
    toxic_doc_freq, doc_freq, toxic_term_freq = np.zeros(
        (3, 1 << FEATURE_BITS), np.int32
    )
    toxic_docs, n_docs = [], 0
    for cues, counts, is_toxic in (
        doc for batch in batches for doc in batch.witnesses()
    ):
        n_docs += 1
        doc_freq[cues] += 1
        if is_toxic:
            toxic_doc_freq[cues] += 1
            toxic_term_freq[cues] += counts
            toxic_docs.append(cues)
    is_selected, is_candidate = np.zeros((2, len(doc_freq)), bool)
    candidates = np.flatnonzero(
        (toxic_doc_freq > 1) | (toxic_term_freq >= MIN_LONE_USES)
    )
    candidates = candidates[
        toxic_doc_freq[candidates] >= CUE_PRECISION * doc_freq[candidates]
    ]
    is_candidate[candidates] = True
    toxic_prior = (len(toxic_docs) + 1) / (n_docs + 2)
    is_selected[candidates] = (
        np.count_nonzero(doc_freq) * toxic_prior ** toxic_doc_freq[candidates] < 0.01
    )
    uncovered = [cues[is_candidate[cues]] for cues in toxic_docs]
    while uncovered := [
        cues for cues in uncovered if len(cues) and not is_selected[cues].any()
    ]:
        cues, coverage = np.unique(np.concatenate(uncovered), return_counts=True)
        is_selected[cues[np.lexsort((toxic_term_freq[cues], coverage))[-1]]] = True
    return is_selected


pickle_module_by_value(__name__)
