"""Span-level language identification.

A word's script determines its candidate languages, and a naive Bayes model over character n-grams
scores the candidates. The Viterbi algorithm then finds the best label sequence for the words of
each text, applying a penalty for every language switch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_distinct,
    lit,
    map_from_arrays,
    shiftrightunsigned,
    xxhash64,
)

from corpusflow.llm.arrays import (
    WHITE_SPACE,
    byte_view,
    split_at_offsets,
    iter_batch_slices,
    byte_membership_mask,
    counts_to_offsets,
    ragged_indices,
    run_starts,
    to_lists,
)
from corpusflow.llm.frames import (
    ColumnFunction,
    batched_udf,
    valid_utf8_or_empty,
    unique_column_name,
    with_struct_fields,
)

UNDETERMINED = "und"

# The main Unicode ranges of each script. All other letters are grouped into one extra script.
SCRIPTS = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

_SCRIPT_COUNT = len(SCRIPTS) + 1
_MIN_SCRIPT_SHARE = 0.02
_MAX_NGRAM_LENGTH = 4
_MODEL_CELLS = 1 << 22
_MAX_FEATURES = 1 << 17
# Cap each word's cost for a candidate language so that a proper name cannot force a switch.
_MAX_WORD_COST = 6.0
_EXCLUDED_SCORE = -1e4
_BATCH_BYTES = 2 << 20

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<lang:string,start:long,end:long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Scripts and n-gram log-probabilities for each language, most frequent language first."""

    languages: list[str]
    scripts: np.ndarray
    weights: np.ndarray


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = 5_000,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train on the labelled rows, using up to about ``examples_per_language`` texts per language.

    Examples are sampled by a hash of the text. N-grams are feature-hashed into a table whose
    total size is bounded regardless of the number of languages.
    """
    labelled_df = docs.filter(col(label).isNotNull()).select(
        valid_utf8_or_empty(text).alias("text"), col(label).cast("string").alias("lang")
    )
    hashed_df = labelled_df.withColumn(
        "draw", shiftrightunsigned(xxhash64("text"), 11) / 2**53
    )
    lang_counts = (
        hashed_df.groupBy("lang").agg(count_distinct("draw").alias("texts")).collect()
    )
    sample_rates = {
        lang: examples_per_language / num_texts
        for lang, num_texts in sorted(
            lang_counts, key=lambda row: (-row["texts"], row["lang"])
        )
    }
    languages = list(sample_rates)
    num_features = min(_MAX_FEATURES, _MODEL_CELLS // max(1, len(languages)) + 1)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _SCRIPT_COUNT + num_features))
        for batch in iter_batch_slices(batches, _BATCH_BYTES):
            for lang in batch["lang"].unique().to_pylist():
                words = _WordBatch(batch["text"].filter(pc.equal(batch["lang"], lang)))
                counts[languages.index(lang)] += words.counts(num_features)
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": indices, "count": counts.ravel()[indices]})

    counts = np.zeros((len(languages), _SCRIPT_COUNT + num_features))
    if languages:
        sample_rate = map_from_arrays(lit(languages), lit(list(sample_rates.values())))[
            col("lang")
        ]
        sampled_df = hashed_df.filter(col("draw") < sample_rate).distinct()
        partial_counts_df = sampled_df.mapInArrow(
            count_features, "cell long, count double"
        )
        indices, totals = (
            partial_counts_df.groupBy("cell").sum("count").toArrow().columns
        )
        counts.ravel()[indices.to_numpy()] = totals.to_numpy()
    script_freqs, ngram_freqs = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts, [_SCRIPT_COUNT])
    )
    weights = np.log(ngram_freqs + 0.1 / num_features).astype(np.float32)
    return LanguageModel(languages, script_freqs >= _MIN_SCRIPT_SHARE, weights)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    text: str = "text",
) -> DataFrame:
    """Add ``lang_spans`` (``lang``, ``start``, ``end`` in code points), ``lang_pred``, ``score``.

    The prediction is the language with the largest share of letters, weighting each span by its
    confidence, and the score is that share. Ties go to the more frequent language, which is also
    predicted, with a score of 0, for a script that no language uses. Null texts and texts without
    letters get ``und`` with a score of 0, as do all texts if the model has no languages.
    """
    return with_struct_fields(
        docs, _make_predict_udf(docs, model, switch_penalty)(valid_utf8_or_empty(text))
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.3,
    switch_penalty: float = 12.0,
    text: str = "text",
) -> DataFrame:
    """Keep rows whose ``identify_languages`` score is at least ``min_score``, adding no columns.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(valid_utf8_or_empty(text).rlike(r"\p{L}"))
    score_col = unique_column_name(docs, "score")
    prediction = _make_predict_udf(docs, model, switch_penalty)(
        valid_utf8_or_empty(text)
    )
    return (
        docs.withColumn(score_col, prediction["score"])
        .filter(col(score_col) >= min_score)
        .drop(score_col)
    )


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best label for each word, given ``scores[label, word]`` for concatenated texts.

    Each step is vectorized across texts. They are sorted longest first, so the texts that still
    have words always form a prefix.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    step_idx, text_idx = ragged_indices(active_counts)
    word_idx = offsets[longest_first][text_idx] + step_idx
    counts, cursor = active_counts.tolist(), 0

    # Score of the best path ending at each label and word, relative to that word's best label.
    path_scores = scores.take(word_idx, axis=1)
    previous = np.zeros((len(scores), len(lengths)), scores.dtype)
    for count in counts:
        current = path_scores[:, cursor : cursor + count]
        current += np.maximum(previous[:, :count], -penalty)
        current -= np.maximum.reduce(current)
        previous, cursor = current, cursor + count

    best_labels = path_scores.argmax(axis=0)
    should_switch = path_scores < -penalty
    should_switch[:, step_idx == lengths[longest_first][text_idx] - 1] = True
    current_labels = np.zeros(len(lengths), np.int64)
    positions = np.arange(len(word_idx))
    for count in reversed(counts):
        active_labels = current_labels[:count]
        step_slice = slice(cursor - count, cursor)
        cursor = cursor - count
        np.copyto(
            active_labels,
            best_labels[step_slice],
            where=should_switch[active_labels, positions[step_slice]],
        )
        best_labels[step_slice] = active_labels
    labels = np.empty_like(best_labels)
    labels[word_idx] = best_labels
    return labels


def _make_predict_udf(
    docs: DataFrame, model: LanguageModel, penalty: float
) -> ColumnFunction:
    if not model.languages:
        model = LanguageModel(
            [UNDETERMINED], np.zeros((1, _SCRIPT_COUNT), bool), np.zeros((1, 1))
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(texts: pa.Array) -> pa.Array:
        return _predict(texts, LanguageModel(**broadcast_model.value), penalty)

    return batched_udf(
        predict, _PREDICTION_SCHEMA, _BATCH_BYTES * 8 // max(8, len(model.languages))
    )


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.StructArray:
    words = _WordBatch(texts)
    scores, has_candidate = words.scores(model)
    scores = scores.take(words.kinds, axis=1)
    labels = viterbi(scores, words.offsets, penalty)

    is_span_start = np.append(labels != np.roll(labels, 1), True)
    is_span_start[words.offsets] = True
    span_starts = np.flatnonzero(is_span_start[:-1])
    text_idx = np.searchsorted(words.offsets, span_starts, "right") - 1
    span_labels = labels[span_starts]
    span_scores = np.add.reduceat(scores, span_starts, axis=1).astype(np.float64)
    odds = np.exp(span_scores - span_scores.max(axis=0))
    confidence = odds[span_labels, np.arange(len(span_starts))] / odds.sum(axis=0)
    letter_counts, recognised_counts, lengths = (
        np.add.reduceat(vocab_counts[words.kinds], span_starts)
        for vocab_counts in (
            words.letters,
            words.letters * has_candidate,
            words.lengths,
        )
    )

    weighted_counts = np.zeros((len(texts), len(model.languages)))
    np.add.at(weighted_counts, (text_idx, span_labels), recognised_counts * confidence)
    total_letters = np.bincount(text_idx, letter_counts, len(texts))
    lang_names = pa.array([*model.languages, UNDETERMINED])
    best_labels = np.where(
        total_letters > 0, weighted_counts.argmax(axis=1), len(model.languages)
    )

    char_offsets = counts_to_offsets(lengths)
    has_letters = letter_counts > 0
    char_starts = char_offsets[:-1] - char_offsets[np.searchsorted(text_idx, text_idx)]
    spans = pa.StructArray.from_arrays(
        [lang_names.take(span_labels), char_starts, char_starts + lengths],
        ["lang", "start", "end"],
    )
    spans = to_lists(
        spans.filter(has_letters),
        np.searchsorted(text_idx[has_letters], np.arange(len(texts) + 1)),
    )
    score = np.minimum(weighted_counts.max(axis=1) / np.maximum(total_letters, 1), 1)
    return pa.StructArray.from_arrays(
        [lang_names.take(best_labels), score, spans],
        ["lang_pred", "score", "lang_spans"],
    )


class _WordBatch:
    """Dictionary-encoded words of a batch, so that each distinct word is analysed only once.

    Words include their trailing whitespace. ``kinds`` holds each word's dictionary index and
    ``offsets`` delimits the words of each text. ``lengths`` and ``letters`` hold the code point
    and letter counts of each distinct word.
    """

    def __init__(self, texts: pa.Array):
        data, offsets = byte_view(texts)
        starts = run_starts(~byte_membership_mask(data, WHITE_SPACE), offsets)
        words = split_at_offsets(data, starts).view(pa.string()).dictionary_encode()
        self.kinds = words.indices.to_numpy()
        self.offsets = np.searchsorted(starts, offsets)
        self.lengths = pc.utf8_length(words.dictionary).to_numpy()

        # Code points of the distinct words. Non-letters become 0, and each word is padded with 0s.
        lowercased = byte_view(pc.utf8_lower(words.dictionary))[0].tobytes().decode()
        code_points = np.frombuffer(lowercased.encode("utf-32-le"), np.uint32)
        code_points = code_points * np.char.isalpha(code_points.view("U1"))
        pad_offsets = 2 * np.arange(len(self.lengths))
        self._starts = counts_to_offsets(self.lengths)[:-1] + pad_offsets
        self._points = np.zeros(len(code_points) + 2 * len(pad_offsets), np.uint32)
        self._points[
            np.arange(len(code_points)) + np.repeat(pad_offsets + 1, self.lengths)
        ] = code_points
        self.letters = np.add.reduceat(self._points > 0, self._starts, dtype=np.int64)

    def counts(self, num_features: int) -> np.ndarray:
        """Return the letter count per script, followed by the count per n-gram feature."""
        occurrences = np.repeat(np.bincount(self.kinds).astype(float), self.lengths + 2)
        script_counts = np.bincount(
            self._scripts(), occurrences * (self._points > 0), _SCRIPT_COUNT
        )
        ngram_counts = sum(
            np.bincount(ids, occurrences, num_features + 1)
            for ids in self._grams(num_features)
        )
        return np.concatenate((script_counts, ngram_counts[1:]))

    def scores(self, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's language scores (best is 0) and a has-candidate flag."""
        script_bits = np.left_shift(1, self._scripts(), dtype=np.int32) * (
            self._points > 0
        )
        lang_masks = model.scripts @ (1 << np.arange(_SCRIPT_COUNT))
        candidates = (
            lang_masks[:, None] & np.bitwise_or.reduceat(script_bits, self._starts)
        ) > 0
        scores = np.zeros(candidates.shape, np.float32)
        weights = np.pad(model.weights, [(0, 0), (1, 0)])
        for feature_ids in self._grams(model.weights.shape[1]):
            for lang_idx, lang_weights in enumerate(weights):
                scores[lang_idx] += np.add.reduceat(
                    lang_weights.take(feature_ids), self._starts
                )
        # Each letter is part of n-grams of every length, which overstates the evidence.
        scores /= _MAX_NGRAM_LENGTH
        scores -= scores.max(axis=0, where=candidates, initial=-np.inf)
        has_candidate = candidates.any(axis=0)
        fill_scores = np.where(has_candidate, _EXCLUDED_SCORE, 0).astype(np.float32)
        return (
            np.where(candidates, np.maximum(scores, -_MAX_WORD_COST), fill_scores),
            has_candidate,
        )

    def _scripts(self) -> np.ndarray:
        script_lookup = np.full(0x110000, len(SCRIPTS), np.uint8)
        for script_idx, ranges in enumerate(SCRIPTS.values()):
            for low, high in ranges:
                script_lookup[low : high + 1] = script_idx
        return script_lookup.take(self._points)

    def _grams(self, num_features: int) -> Iterator[np.ndarray]:
        """For each n-gram length, yield the 1-based feature id at every position, or 0 if none.

        An n-gram is a run of letters, optionally including the word boundary on either side.
        """
        num_points = len(self._points)
        code_points = np.append(self._points, np.zeros(_MAX_NGRAM_LENGTH, np.uint32))
        is_letter = [
            code_points[shift : shift + num_points] > 0
            for shift in range(_MAX_NGRAM_LENGTH)
        ]
        hashes = np.ones(num_points, np.uint32)
        for last in range(_MAX_NGRAM_LENGTH):
            hashes += code_points[last : last + num_points]
            hashes *= np.uint32(0x9E3779B1)
            hashes ^= hashes >> 15
            is_valid = (
                is_letter[0] | is_letter[last]
                if last < 2
                else np.all(is_letter[1:last], axis=0)
            )
            yield (
                ((hashes >> 1) // (2**31 // num_features + 1) + 1) * is_valid
            ).astype(np.int64)
