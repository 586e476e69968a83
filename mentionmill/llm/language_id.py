"""Language identification for texts that may mix languages.

A word's script determines its candidate languages, which are scored by character n-grams. The Viterbi algorithm
then finds the best label sequence, with a penalty for each language switch, to produce the language spans.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mentionmill.llm import batches
from mentionmill.operators.partitioning import ensure_parallelism

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
MIN_SCORE = 0.3

MAX_NGRAM_LENGTH = 4
NGRAM_BITS = 17
NGRAM_SLOTS = 1 << NGRAM_BITS
# The model uses 0.5 MB per language, regardless of corpus size.
MAX_LANGUAGES = 256
# Interpolation weight of the cross-language average in each language's n-gram probabilities.
SMOOTHING = 0.02
# A language is a candidate for a script if at least this fraction of its letters use that script.
MIN_SCRIPT_SHARE = 0.02

# Maps the first code point of each Unicode range to the script of its letters.
SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "Syriac",
    0x0750: "Arabic",
    0x0780: "Thaana",
    0x07C0: "other",
    0x0870: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "other",
    0xFB50: "Arabic",
    0xFF00: "Latin",
    0xFF66: "Kana",
    0xFFA0: "other",
    0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_RANGES.values()))
_RANGE_STARTS = np.array(list(SCRIPT_RANGES), np.uint32)
_RANGE_SCRIPTS = np.array(
    [SCRIPTS.index(script) for script in SCRIPT_RANGES.values()], np.uint8
)

PREDICTION_SCHEMA = "struct<lang: string, score: double, spans: array<struct<start_pos: int, end_pos: int, lang: string>>>"


@dataclass(frozen=True)
class LanguageModel:
    """Languages by descending training letter count, with their log-odds per n-gram hash slot and script bitmasks."""

    languages: list[str]
    weights: np.ndarray
    scripts: np.ndarray


class _TokenizedTexts:
    """Texts split before each word into contiguous tokens, dictionary-encoded so each distinct token is analysed once."""

    def __init__(self, texts: pa.Array):
        data, text_offsets = batches.to_byte_buffers(texts)
        is_space = batches.IS_SPACE[data]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[:-1] & ~is_space[1:]
        is_boundary[text_offsets] = True
        token_offsets = np.flatnonzero(is_boundary)
        tokens = batches.from_byte_buffers(
            data, token_offsets, pa.string()
        ).dictionary_encode()
        self.per_text = np.diff(np.searchsorted(token_offsets, text_offsets))
        self.entries = tokens.indices.to_numpy()
        self.entry_chars = pc.utf8_length(tokens.dictionary).to_numpy()

        padded = pc.binary_join_element_wise(
            "", pc.utf8_lower(tokens.dictionary), "", " "
        )
        codepoints, self.entry_widths = batches.code_points(padded)
        self.is_letter = np.strings.isalpha(codepoints.view("<U1"))
        self.letters = np.where(self.is_letter, codepoints, 0)

    def by_entry(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-character values for each distinct token."""
        return reducer.reduceat(
            values, batches.lengths_to_offsets(self.entry_widths)[:-1], axis=0
        )

    def scripts(self) -> np.ndarray:
        return _RANGE_SCRIPTS[
            np.searchsorted(_RANGE_STARTS, self.letters, side="right") - 1
        ]

    def ngrams(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the hash slot at every position and a mask of the n-grams within one word.

        The first and last characters of an n-gram may be word boundaries.
        """
        hashes = np.zeros(len(self.letters), np.uint32)
        for last_offset in range(MAX_NGRAM_LENGTH):
            hashes = (
                (hashes ^ hashes >> 15) + np.roll(self.letters, -last_offset) + 1
            ) * np.uint32(0x9E3779B1)
            if last_offset < 2:
                within_word = self.is_letter | np.roll(self.is_letter, -last_offset)
            else:
                within_word = np.logical_and.reduce(
                    [
                        np.roll(self.is_letter, -offset)
                        for offset in range(1, last_offset)
                    ]
                )
            yield hashes >> (32 - NGRAM_BITS), within_word


def _count_features(labelled: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature counts per language: n-gram slots first, then letters per script."""
    counts_by_language = defaultdict(lambda: np.zeros(NGRAM_SLOTS + len(SCRIPTS)))
    for batch in labelled:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts = counts_by_language[language]
            for chunk in batches.text_slices(texts):
                tokens = _TokenizedTexts(texts[chunk])
                frequencies = np.repeat(
                    np.bincount(tokens.entries).astype(float), tokens.entry_widths
                )
                for slots, within_word in tokens.ngrams():
                    counts[:NGRAM_SLOTS] += np.bincount(
                        slots, frequencies * within_word, NGRAM_SLOTS
                    )
                counts[NGRAM_SLOTS:] += np.bincount(
                    tokens.scripts(), frequencies * tokens.is_letter, len(SCRIPTS)
                )
    for language, counts in counts_by_language.items():
        feature_ids = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            {
                "language": np.full_like(feature_ids, language),
                "feature": feature_ids,
                "uses": counts[feature_ids],
            }
        )


def train(documents: DataFrame, max_languages: int = MAX_LANGUAGES) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Rows are not deduplicated. Labels whose texts contain no letters are dropped, so the model may have no
    languages. To bound the model size, more than ``max_languages`` labels raise a ``ValueError``.
    """
    labelled_df = documents.select(F.col("lang").cast("string"), "text").dropna(
        subset="lang"
    )
    labels = sorted(
        label
        for (label,) in labelled_df.select("lang")
        .distinct()
        .limit(max_languages + 1)
        .collect()
    )
    if len(labels) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} language labels"
        )
    language_ids = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("lang")).cast("int")
        - 1
    )
    batches.limit_batch_bytes(documents.sparkSession)
    encoded_df = ensure_parallelism(
        labelled_df.select(
            language_ids.alias("language"), batches.valid_text("text").alias("text")
        )
    )
    partial_counts_df = encoded_df.mapInArrow(
        _count_features, "language int, feature int, uses double"
    )
    language_ids, feature_ids, frequencies = (
        partial_counts_df.groupBy("language", "feature").sum("uses").toArrow().columns
    )
    counts = np.zeros((NGRAM_SLOTS + len(SCRIPTS), len(labels)), np.float32)
    counts[feature_ids.to_numpy(), language_ids.to_numpy()] = frequencies.to_numpy()

    letter_counts = counts[NGRAM_SLOTS:].sum(axis=0)
    trained_ids = np.argsort(-letter_counts, kind="stable")[
        : np.count_nonzero(letter_counts)
    ]
    probs = counts[:NGRAM_SLOTS, trained_ids] / counts[:NGRAM_SLOTS, trained_ids].sum(
        axis=0
    )
    mean_probs = probs.sum(axis=1, keepdims=True) / max(len(trained_ids), 1)
    odds = np.divide(probs, mean_probs, out=np.ones_like(probs), where=mean_probs > 0)
    uses_script = (
        counts[NGRAM_SLOTS:, trained_ids]
        >= MIN_SCRIPT_SHARE * letter_counts[trained_ids]
    )
    return LanguageModel(
        [labels[i] for i in trained_ids],
        np.ascontiguousarray(np.log((1 - SMOOTHING) * odds + SMOOTHING), np.float32),
        (1 << np.arange(len(SCRIPTS))) @ uses_script,
    )


def viterbi(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """Return the best label for each word, given scores with shape (words, labels) and each text's word count."""
    positions, step_offsets = batches.time_major_layout(lengths)
    path_scores = np.empty_like(scores)
    path_scores[positions] = scores
    for prev_start, start, end in zip(step_offsets, step_offsets[1:], step_offsets[2:]):
        prev_rows = path_scores[prev_start : prev_start + end - start]
        path_scores[start:end] += np.maximum(
            prev_rows - prev_rows.max(axis=1, keepdims=True), -penalty
        )
    labels = path_scores.argmax(axis=1)
    can_keep_label = (
        path_scores
        >= np.take_along_axis(path_scores, labels[:, None], axis=1) - penalty
    )
    for end, start, prev_start in zip(
        step_offsets[::-1], step_offsets[-2::-1], step_offsets[-3::-1]
    ):
        prev_rows = np.arange(prev_start, prev_start + end - start)
        next_labels = labels[start:end]
        np.copyto(
            labels[prev_start : prev_start + end - start],
            next_labels,
            where=can_keep_label[prev_rows, next_labels],
        )
    return labels[positions]


def _word_scores(
    tokens: _TokenizedTexts, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct token's score per language, and whether any language uses its script."""
    scores = np.zeros((len(tokens.entry_widths), len(model.languages)), np.float32)
    for slots, within_word in tokens.ngrams():
        scores += (
            tokens.by_entry(model.weights.take(slots, axis=0) * within_word[:, None])
            / MAX_NGRAM_LENGTH
        )
    script_masks = tokens.by_entry(
        tokens.is_letter.astype(np.int64) << tokens.scripts(), np.bitwise_or
    )
    is_candidate = script_masks[:, None] & model.scripts != 0
    has_known_script = is_candidate.any(axis=1)
    return (
        np.where(
            is_candidate,
            scores,
            np.where(has_known_script, -np.inf, 0).astype(np.float32)[:, None],
        ),
        has_known_script,
    )


def _build_spans(
    tokens: _TokenizedTexts,
    labels: np.ndarray,
    has_letters: np.ndarray,
    names: pa.Array,
) -> pa.Array:
    text_ids = np.repeat(np.arange(len(tokens.per_text)), tokens.per_text)
    char_offsets = batches.lengths_to_offsets(tokens.entry_chars[tokens.entries])
    starts = np.flatnonzero(np.diff(text_ids * len(names) + labels, prepend=-1))
    ends = np.append(starts, len(labels))[1:]
    starts, ends = (bound[has_letters[text_ids[starts]]] for bound in (starts, ends))
    text_starts = char_offsets[
        batches.lengths_to_offsets(tokens.per_text)[text_ids[starts]]
    ]
    fields = [
        *(
            (char_offsets[bound] - text_starts).astype(np.int32)
            for bound in (starts, ends)
        ),
        names.take(labels[starts]),
    ]
    spans = pa.StructArray.from_arrays(fields, ["start_pos", "end_pos", "lang"])
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids[starts], np.arange(len(has_letters) + 1)), spans
    )


def _predict(texts: pa.Array, model: LanguageModel, penalty: float) -> pa.Array:
    tokens = _TokenizedTexts(texts)
    num_texts = len(texts)
    num_languages = len(model.languages)
    scores, has_known_script = (
        values[tokens.entries] for values in _word_scores(tokens, model)
    )
    labels = viterbi(scores, tokens.per_text, penalty)

    text_ids = np.repeat(np.arange(num_texts), tokens.per_text)
    letter_counts = tokens.by_entry(tokens.is_letter.astype(np.int32))[tokens.entries]
    total_letters = np.bincount(text_ids, letter_counts, num_texts)
    letters_by_language = np.bincount(
        text_ids * num_languages + labels,
        letter_counts * has_known_script,
        num_texts * num_languages,
    ).reshape(num_texts, num_languages)
    dominant_labels = letters_by_language.argmax(axis=1)
    is_dominant = labels == dominant_labels[text_ids]
    log_likelihood = np.column_stack(
        [
            np.bincount(text_ids[is_dominant], column[is_dominant], num_texts)
            for column in scores.T
        ]
    )
    likelihood = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    confidence = likelihood[np.arange(num_texts), dominant_labels] / likelihood.sum(
        axis=1
    )

    names = pa.array([*model.languages, UNDETERMINED])
    fields = {
        "lang": names.take(np.where(total_letters > 0, dominant_labels, num_languages)),
        "score": confidence
        * letters_by_language.max(axis=1)
        / np.maximum(total_letters, 1),
        "spans": _build_spans(tokens, labels, total_letters > 0, names),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def identify_language(
    text: Column | str, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> Column:
    """Return a struct with the ``lang``, ``score`` and ``spans`` of the full text.

    Spans cover the text without gaps or overlaps, using zero-based, end-exclusive code point offsets. ``lang`` is
    the language whose spans contain the most letters; ties go to the one with more training data. ``score``, from
    0 to 1, is that language's fraction of the letters times the model's confidence in its spans. Letters in a
    script unknown to the model are not attributed to any language.

    Returns ``und``, 0 and no spans if the text is null or has no letters, or if the model has no languages.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            PREDICTION_SCHEMA
        )
    broadcast_model = SparkSession.active().sparkContext.broadcast(vars(model))
    # Each slice holds a score per word and language, so use smaller slices when there are more languages.
    slice_bytes = 4 * batches.SLICE_BYTES // max(len(model.languages), 4)

    def make_predictor():
        return partial(
            _predict,
            model=LanguageModel(**broadcast_model.value),
            penalty=switch_penalty,
        )

    return batches.map_texts(text, make_predictor, PREDICTION_SCHEMA, slice_bytes)


def with_language(
    documents: DataFrame, model: LanguageModel, switch_penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add or overwrite the ``lang_pred``, ``score`` and ``spans`` columns using ``identify_language``."""
    prediction = identify_language("text", model, switch_penalty)
    return ensure_parallelism(documents).withColumns(
        {
            "lang_pred": prediction["lang"],
            "score": prediction["score"],
            "spans": prediction["spans"],
        }
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose detected language scores at least ``min_score``, leaving their columns unchanged.

    Null texts and texts without letters are always dropped. A model with no languages drops only those.
    """
    if not model.languages:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    prediction = identify_language("text", model)
    return documents.filter(
        (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
