"""License detection using the Dice coefficient between the word bigrams of passages and templates.

A passage is any span of complete sentences or lines, up to the full text. It may also start or end mid-sentence
on a template bigram, but then only matches templates that end in the same bigram. Notices end in the license
name, so this prevents false positives such as the first words of "released under the bridge".

For bigram counts a and b with overlap s, Dice is 2s / (a + b). To reach a threshold t, s must be at least
t / (2 - t) of both a and b. This bound prunes nearly all passages up front for containing too few template
bigrams, and limits the rest to templates of similar length. Pruning introduces no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_intdigest

from mentionmill.llm.batches import as_bytes, map_texts, positions_in_runs
from mentionmill.llm.license_templates import CATEGORIES, Template, standard_templates
from mentionmill.operators.partitioning import ensure_parallelism

MIN_DICE = 0.8
# Each task holds the bigram-by-template count matrix in memory, at two bytes per cell.
MAX_INDEX_CELLS = 50_000_000

MATCHES_SCHEMA = "array<struct<license_id: string, category: string, dice: double, first_line: int, last_line: int>>"
_MATCH_TYPE = pa.struct(
    dict(
        license_id=pa.string(),
        category=pa.string(),
        dice=pa.float64(),
        first_line=pa.int32(),
        last_line=pa.int32(),
    )
)
# Token ids of the boundary markers in normalized text. Out-of-vocabulary words get id 0.
_SENTENCE_END, _LINE_END = -1, -2
_BOUNDARY_MARKERS = {b".": _SENTENCE_END, b"|": _LINE_END}
_SENTENCE_END_TABLE = bytes.maketrans(b"!?;|\t\r", b"...   ")
_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() or byte in b"\n|" else 32
    for byte in range(256)
)


def _normalize_and_tokenize(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text's tokens with case and spelling normalized, punctuation removed, and sentence/line ends marked."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pN\pM]", " "
    )
    for text in as_bytes(normalized):
        text = (
            text.replace(b"licence", b"license")
            .translate(_SENTENCE_END_TABLE)
            .replace(b". ", b"|")
            .translate(_PUNCTUATION_TABLE)
        )
        yield (text.replace(b"|", b" . ").replace(b"\n", b" | ") + b" |").split()


class _TemplateIndex:
    """Bigram count index over license templates, sorted by ascending length."""

    def __init__(self, templates: Sequence[Template], min_dice: float):
        tokenized = _normalize_and_tokenize(
            pa.array([template.text for template in templates], pa.string())
        )
        template_words = [
            [word for word in words if word not in _BOUNDARY_MARKERS]
            for words in tokenized
        ]
        by_size = sorted(
            (len(words) - 1, i)
            for i, words in enumerate(template_words)
            if len(words) > 1
        )
        if not by_size or not 0 < min_dice <= 1:
            raise ValueError(
                "A scan needs a template of two words or more, and a threshold above 0 and up to 1"
            )
        self.labels = [
            (templates[i].license_id, templates[i].category) for _, i in by_size
        ]
        self.sizes = np.array([size for size, _ in by_size])
        # The tolerance prevents rounding error from pruning a passage exactly on the bound.
        self.min_dice = min_dice
        self.min_share = min_dice / (2 - min_dice) - 1e-6
        self.numbers = {
            word: n
            for n, word in enumerate(
                sorted(set(chain.from_iterable(template_words))), 1
            )
        } | _BOUNDARY_MARKERS
        codes = [self._codes(self._numbered(template_words[i])) for _, i in by_size]
        self.bigrams = np.unique(np.concatenate(codes))
        if len(self.bigrams) * len(codes) > MAX_INDEX_CELLS:
            raise ValueError(
                "These templates are too many for one scan; scan with a part of them at a time"
            )
        self.counts = np.zeros((len(self.bigrams) + 1, len(codes)), np.uint16)
        for column, template_codes in enumerate(codes):
            np.add.at(
                self.counts[:, column], np.searchsorted(self.bigrams, template_codes), 1
            )
        self.closing_rows = np.searchsorted(
            self.bigrams, [template_codes[-1] for template_codes in codes]
        )

    def _numbered(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(
            map(self.numbers.get, words, repeat(0)), np.int64, len(words)
        )

    def _codes(self, token_ids: np.ndarray) -> np.ndarray:
        return token_ids[:-1] * len(self.numbers) + token_ids[1:]

    def _rows(self, token_ids: np.ndarray) -> np.ndarray:
        """Return the ``counts`` row of the bigram starting at each word, or -1 (the all-zero row) if not indexed."""
        rows = np.full(len(token_ids), -1)
        in_vocab = np.flatnonzero((token_ids[:-1] > 0) & (token_ids[1:] > 0))
        codes = self._codes(token_ids)[in_vocab]
        indices = np.searchsorted(self.bigrams[:-1], codes)
        rows[in_vocab] = np.where(self.bigrams[indices] == codes, indices, -1)
        return rows

    def _best(
        self, rows: np.ndarray, sizes: np.ndarray, is_aligned: np.ndarray
    ) -> tuple[float, float, int, int] | None:
        """Return the best (score, Dice, size, template index) over the given prefix sizes of ``rows``, or None."""
        start, end = np.searchsorted(
            self.sizes, [sizes[0] * self.min_share, sizes[-1] / self.min_share]
        )
        if start == end:
            return None
        order = np.argsort(rows, kind="stable")
        prior_counts = np.empty_like(rows)
        prior_counts[order] = np.arange(len(rows)) - np.searchsorted(
            rows[order], rows[order]
        )
        overlap = np.cumsum(
            prior_counts[:, None] < self.counts[rows, start:end], axis=0
        )[sizes - 1]
        dice = 2 * overlap / (sizes[:, None] + self.sizes[start:end])
        is_eligible = is_aligned[:, None] | (
            rows[sizes - 1, None] == self.closing_rows[start:end]
        )
        scores = np.where(is_eligible & (dice >= self.min_dice), dice * overlap, 0)
        passage_idx, template_idx = np.unravel_index(scores.argmax(), scores.shape)
        best = (
            scores[passage_idx, template_idx],
            dice[passage_idx, template_idx],
            sizes[passage_idx],
            start + template_idx,
        )
        return best if best[0] else None

    def _candidates(
        self, rows: np.ndarray, is_last: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the best match per start position as (negated score, first word, last word, Dice, template index)."""
        is_first = np.append(True, is_last)[:-1]
        start_positions = np.flatnonzero(is_first | (rows >= 0))
        end_positions = np.flatnonzero(
            is_last | np.append(False, np.isin(rows, self.closing_rows))[:-1]
        )
        # A passage has enough indexed bigrams if and only if this running surplus is no lower at its end than its start.
        surplus = (
            np.cumsum(rows >= 0) - (rows >= 0) - self.min_share * np.arange(len(rows))
        )
        suffix_max = np.append(
            np.maximum.accumulate(surplus[end_positions][::-1])[::-1], -np.inf
        )
        lower = np.searchsorted(
            end_positions,
            start_positions + int(np.ceil(self.sizes[0] * self.min_share)),
        )
        upper = np.searchsorted(
            end_positions,
            start_positions + int(self.sizes[-1] / self.min_share),
            side="right",
        )
        # Memoize comparisons, since the same passages recur within and across texts.
        match_cache = {}
        for i in np.flatnonzero(suffix_max[lower] >= surplus[start_positions]):
            first = start_positions[i]
            ends = end_positions[lower[i] : upper[i]]
            ends = ends[
                (surplus[ends] >= surplus[first]) & (text_ids[ends] == text_ids[first])
            ]
            if not len(ends):
                continue
            passages = (
                rows[first : ends[-1]],
                ends - first,
                is_first[first] & is_last[ends],
            )
            cache_key = tuple(map(xxh3_128_intdigest, passages))
            if cache_key not in match_cache:
                match_cache[cache_key] = self._best(*passages)
            if match_cache[cache_key]:
                score, dice, size, template_idx = match_cache[cache_key]
                yield -score, first, first + size, dice, template_idx

    def scan(self, texts: pa.Array) -> pa.Array:
        encoded = [self._numbered(words) for words in _normalize_and_tokenize(texts)]
        lengths = np.fromiter(map(len, encoded), np.int64)
        tokens = np.concatenate(encoded)
        positions = np.flatnonzero(tokens >= 0)
        text_ids = np.repeat(np.arange(len(texts)), lengths)[positions]
        line_ends = np.flatnonzero(tokens == _LINE_END)
        text_starts = np.flatnonzero(positions_in_runs(lengths) == 0)
        candidates = self._candidates(
            self._rows(tokens[positions]), tokens[positions + 1] < 0, text_ids
        )

        is_matched = np.zeros(len(positions), bool)
        results = [{} for _ in texts]
        for _, first, last, dice, template_idx in sorted(candidates):
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                line_offset, *lines = np.searchsorted(
                    line_ends,
                    [text_starts[text_ids[first]], positions[first], positions[last]],
                )
                results[text_ids[first]][first] = (
                    *self.labels[template_idx],
                    dice,
                    *(line - line_offset + 1 for line in lines),
                )
        return pa.array(
            [[matches[first] for first in sorted(matches)] for matches in results],
            pa.list_(_MATCH_TYPE),
        )


def license_matches(
    text: Column | str,
    templates: Sequence[Template] | None = None,
    min_dice: float = MIN_DICE,
) -> Column:
    """Return all template matches in a text, in order, with their Dice coefficients and 1-based line ranges.

    Matching ignores case, punctuation, comment markers and line wrapping; repeated bigrams count each time.
    Among overlapping matches, the highest score (shared bigrams times Dice) is kept. Ties prefer the earlier,
    shorter passage, then the smaller, earlier template. Null or empty text has no matches.
    """
    index = _TemplateIndex(
        standard_templates() if templates is None else templates, min_dice
    )
    return map_texts(text, lambda: index.scan, MATCHES_SCHEMA)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] | None = None,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``matches``, and the strictest match's ``license_id``, ``category`` and ``dice``.

    The last three are null if nothing matches. Unknown categories rank as the strictest. Rows with null or
    duplicate ids are scanned independently, and other columns are ignored. Empty input returns no rows.
    """
    texts_df = ensure_parallelism(documents.select("doc_id", "text"))
    matches_df = texts_df.select(
        "doc_id", license_matches("text", templates, min_dice).alias("matches")
    )

    def build_sort_key(match: Column) -> Column:
        permissiveness = F.array_position(
            F.lit(list(reversed(CATEGORIES))), match["category"]
        )
        return F.struct(
            -permissiveness,
            *(
                match[field].alias(field)
                for field in ("dice", "license_id", "category")
            ),
        )

    strictest_df = matches_df.withColumn(
        "strictest", F.array_max(F.transform("matches", build_sort_key))
    )
    return strictest_df.select(
        "doc_id",
        "strictest.license_id",
        "strictest.category",
        "strictest.dice",
        "matches",
    )
