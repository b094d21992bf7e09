"""Token graph for PII tagging: tokens, their features and the edges between them.

A token is a word stripped of surrounding punctuation. Only tokens with an uppercase letter, a digit
or an ``@`` are candidates for a label. The rest are always non-PII and only provide context.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetmart.llm.batches import as_numpy, utf8_bytes
from fleetmart.llm.pii_patterns import PATTERN_KINDS, REFUTED, luhn_checksum
from fleetmart.llm.skip_chain import ADJACENT, REPEATED, SIMILAR, Edges
from fleetmart.llm.spans import Span
from fleetmart.llm.words import GOLDEN_RATIO_64, Words, hash_strings, mix64

_PUNCTUATION = "!\"#$%&'()*,-./:;<=>?[\\]^_`{|}~«»“”‘’¡¿…"
# Link each mention to its 1st, 2nd and 4th subsequent occurrences rather than to all of them.
_SKIP_DISTANCES = (1, 2, 4)
_LONG_RUN = 5
_TEXT_STRIDE = 2**32


@dataclass(frozen=True)
class TokenGraph:
    """Candidate tokens in a chunk of texts: row indices, code point offsets, features and edges.

    ``continues`` is true if no word or closing punctuation separates a token from the previous one.
    """

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    continues: np.ndarray
    in_brackets: np.ndarray
    features: np.ndarray
    edges: list[Edges]

    @classmethod
    def of(cls, texts: pa.Array, matches: Sequence[Sequence[Span]]) -> "TokenGraph":
        """Build the graph from non-null texts and their pattern matches, including refuted ones."""
        words = Words.of(texts)
        vocab = _VocabularyFeatures(words.vocabulary)
        positions = np.flatnonzero(vocab.is_free[words.codes])
        rows = words.rows[positions]
        codes = words.codes[positions]
        starts = (
            _to_code_point_offsets(texts, rows, words.byte_starts[positions])
            + vocab.leads[codes]
        )
        ends = starts + vocab.lengths[codes]

        def get_context(values: np.ndarray, offset: int) -> np.ndarray:
            shifted = positions + offset
            clipped = shifted.clip(0, len(words.codes) - 1)
            return values[words.codes[clipped]] * (
                (clipped == shifted) & (words.rows[clipped] == rows)
            )

        continues = np.diff(positions + rows, prepend=-2) == 1
        continues[1:] &= ~vocab.is_closed[codes[:-1]]
        run_ids = np.cumsum(~continues)
        run_length = np.minimum(np.bincount(run_ids)[run_ids], _LONG_RUN).view(
            np.uint64
        )
        shape = vocab.shapes[codes]
        token_class = vocab.sorts[codes]
        match_kinds = [*PATTERN_KINDS, REFUTED]
        match_spans = [
            [
                span._replace(kind=REFUTED) if span.origin == REFUTED else span
                for span in spans
            ]
            for spans in matches
        ]
        templates = [
            [token_class],
            [shape],
            [vocab.words[codes]],
            [
                token_class,
                _spans_to_token_labels(
                    rows, starts, ends, match_spans, match_kinds
                ).view(np.uint64),
            ],
            [token_class, get_context(vocab.words, -1)],
            [token_class, get_context(vocab.words, -1), get_context(vocab.words, -2)],
            [token_class, get_context(vocab.words, 1)],
            [token_class, get_context(vocab.words, -2) * continues],
            [
                token_class,
                get_context(vocab.words, -3) * (continues & np.roll(continues, 1)),
            ],
            [token_class, run_length, continues],
            [shape, get_context(vocab.shapes, -1), get_context(vocab.is_closed, -1)],
            [shape, get_context(vocab.shapes, 1), vocab.is_closed[codes]],
        ]
        features = np.array(
            [_cross_features(index, parts) for index, parts in enumerate(templates)]
        )
        successors = np.flatnonzero(continues)
        edges = [
            Edges(ADJACENT, successors - 1, successors),
            *_skip_edges(rows, codes, vocab),
        ]
        return cls(
            rows, starts, ends, continues, vocab.in_brackets[codes], features, edges
        )

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each token with the 1-based index of an overlapping span's kind, or 0 if none."""
        return _spans_to_token_labels(self.rows, self.starts, self.ends, spans, kinds)


class _VocabularyFeatures:
    """Word features, computed once per vocabulary entry rather than per occurrence."""

    def __init__(self, vocabulary: pa.Array):
        left_trimmed = pc.utf8_ltrim(vocabulary, _PUNCTUATION)
        tokens = pc.utf8_rtrim(left_trimmed, _PUNCTUATION)
        is_possessive = pc.or_(pc.ends_with(tokens, "'s"), pc.ends_with(tokens, "’s"))
        tokens = pc.if_else(
            is_possessive, pc.utf8_slice_codeunits(tokens, 0, -2), tokens
        )
        self.leads = as_numpy(
            pc.subtract(pc.utf8_length(vocabulary), pc.utf8_length(left_trimmed))
        )
        self.lengths = as_numpy(pc.utf8_length(tokens))
        self.words = hash_strings(pc.utf8_lower(vocabulary))
        self.is_closed = as_numpy(
            pc.not_equal(pc.ascii_rtrim(vocabulary, ".,;:!?"), vocabulary)
        )
        in_brackets = pc.and_(
            pc.starts_with(vocabulary, "("), pc.ends_with(vocabulary, ")")
        )
        self.in_brackets = as_numpy(in_brackets)

        # Nearly all tokens are alphabetic, so use three placeholders to avoid computing each shape.
        case_shapes = pc.if_else(pc.utf8_is_title(tokens), "Aa", tokens)
        case_shapes = pc.if_else(pc.utf8_is_upper(tokens), "A", case_shapes)
        case_shapes = pc.if_else(pc.utf8_is_lower(tokens), "a", case_shapes)
        shape_keys = pc.if_else(
            pc.utf8_is_alpha(tokens), case_shapes, tokens
        ).dictionary_encode()
        shapes = [_word_shape(key) for key in shape_keys.dictionary.to_pylist()]
        token_classes = [
            1 + max(map("A0@".find, shape), default=-1) for shape in shapes
        ]
        self.shapes = hash_strings(pa.array(shapes, pa.string()))[
            as_numpy(shape_keys.indices)
        ]
        self.sorts = np.array(token_classes, np.uint64)[as_numpy(shape_keys.indices)]
        self.is_free = self.sorts > 0

        candidates = tokens.filter(self.is_free)
        normalized = pc.utf8_lower(candidates)
        for separator in "-./":
            normalized = pc.replace_substring(normalized, separator, "")
        self.spellings, self.likenesses = np.zeros((2, len(vocabulary)), np.int64)
        self.spellings[self.is_free] = as_numpy(candidates.dictionary_encode().indices)
        self.likenesses[self.is_free] = as_numpy(normalized.dictionary_encode().indices)


def _word_shape(token: str) -> str:
    """Return the token's word shape, such as ``Aa-00``.

    Uppercase runs map to A, other letter runs to a, and each digit to 0. Numbers of 12 to 19 digits
    that pass the Luhn check get a dedicated shape.
    """

    def classify_char(char: str) -> str:
        return (
            "A"
            if char.isupper()
            else "a" if char.isalpha() else "0" if char.isdigit() else char
        )

    if re.fullmatch("[0-9]{12,19}", token) and not luhn_checksum(token):
        return "0 checked"
    return re.sub("a+", "a", re.sub("A+", "A", "".join(map(classify_char, token))))


def _cross_features(template_index: int, parts: Sequence[np.ndarray]) -> np.ndarray:
    feature = np.full(len(parts[0]), template_index + 1, np.uint64)
    for part in parts:
        feature = mix64(feature * GOLDEN_RATIO_64 + part)
    return feature


def _skip_edges(
    rows: np.ndarray, codes: np.ndarray, vocab: _VocabularyFeatures
) -> list[Edges]:
    """Link tokens in the same text that are identical or differ only in case and separators."""
    mention_keys = rows * _TEXT_STRIDE + vocab.likenesses[codes]
    order = np.argsort(mention_keys, kind="stable")
    spellings = vocab.spellings[codes]
    edges = []
    for skip in _SKIP_DISTANCES:
        same_key = mention_keys[order[:-skip]] == mention_keys[order[skip:]]
        left = order[:-skip][same_key]
        right = order[skip:][same_key]
        is_exact = spellings[left] == spellings[right]
        edges.append(Edges(REPEATED, left[is_exact], right[is_exact]))
        edges.append(Edges(SIMILAR, left[~is_exact], right[~is_exact]))
    return edges


def _to_code_point_offsets(
    texts: pa.Array, rows: np.ndarray, byte_offsets: np.ndarray
) -> np.ndarray:
    data, bounds = utf8_bytes(texts)
    continuation_bytes = np.flatnonzero(data >> 6 == 0b10)
    prefix_counts = np.searchsorted(continuation_bytes, bounds)[rows]
    return (
        byte_offsets
        - np.searchsorted(continuation_bytes, bounds[rows] + byte_offsets)
        + prefix_counts
    )


def _spans_to_token_labels(
    rows: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    spans: Sequence[Sequence[Span]],
    kinds: Sequence[str],
) -> np.ndarray:
    starts = rows * _TEXT_STRIDE + starts
    ends = rows * _TEXT_STRIDE + ends
    labels = np.zeros(len(rows), np.int64)
    for row, row_spans in enumerate(spans):
        for span in row_spans:
            token_start = ends.searchsorted(
                row * _TEXT_STRIDE + span.start, side="right"
            )
            token_end = starts.searchsorted(row * _TEXT_STRIDE + span.end)
            labels[token_start:token_end] = kinds.index(span.kind) + 1
    return labels
