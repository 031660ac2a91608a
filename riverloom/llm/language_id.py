"""Language identification for mixed-language text.

Each word's script determines its candidate languages, and a character n-gram model scores the word
for each candidate. Viterbi decoding with a language-switch penalty then segments the text into
monolingual spans. A likelihood ratio against random letters separates known languages from unknown ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverloom.llm.sharing import broadcast_with_code
from riverloom.llm.words import Words, chunk_bounds, sizes_to_offsets, iter_text_chunks
from riverloom.runtime import aliased_columns, ensure_parallelism

UNDETERMINED = "und"

# Unicode ranges of the common scripts. All other letters are grouped into one additional script.
SCRIPT_RANGES = {
    "Latin": [
        (0x0041, 0x02AF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F), (0xA640, 0xA69F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_NO_LETTER = 0
_OTHER_SCRIPT = len(SCRIPT_RANGES) + 1
_NUM_SCRIPTS = _OTHER_SCRIPT + 1

# A language is a candidate for a script if at least this fraction of its training words use that script.
_MIN_SCRIPT_SHARE = 0.02

_MAX_NGRAM_ORDER = 4
_NGRAM_HASH_BITS = 17
_NGRAM_BUCKETS = 1 << _NGRAM_HASH_BITS
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Interpolation weight of the uniform distribution, which gives unseen n-grams a non-zero probability.
_SMOOTHING = 0.01

# Unigrams and bigrams are common to all languages of a script, so only longer n-grams count as evidence.
_EVIDENCE_NGRAM_ORDER = 3

# The model is collected to the driver and broadcast, so the number of labels must be bounded.
MAX_LANGUAGES = 256

# Limit on text bytes times number of languages scored in one chunk.
_CHUNK_BUDGET = 8 << 20

_SPAN_FIELDS = ["start", "end", "lang"]
DETECTION_SCHEMA = "lang string, score double, spans array<struct<start: long, end: long, lang: string>>, evidence double"


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Hashed n-gram log-probabilities, log-ratios to a uniform baseline, and candidate scripts (1 MB per language)."""

    languages: list[str]
    log_probabilities: np.ndarray
    log_ratios: np.ndarray
    candidates: np.ndarray

    def label(self, texts: pa.Array, switch_penalty: float) -> pa.StructArray:
        """Detect languages for one batch of texts. See :func:`detect` for the output fields."""
        words = Words(texts)
        features = _WordFeatures(words.vocabulary, self._script_table)
        alpha_positions = np.flatnonzero(
            features.letters[words.ids] * bool(self.languages)
        )
        word_ids = words.ids[alpha_positions]
        starts, ends, states = viterbi_spans(
            self._word_scores(features),
            word_ids,
            np.searchsorted(alpha_positions, words.bounds),
            switch_penalty,
        )
        text_indices = words.text_of(alpha_positions[starts])

        letter_counts = features.letters[word_ids]
        labels = np.repeat(states, ends - starts)
        script_matches = self.candidates[labels, features.scripts[word_ids]]
        letters_by_lang = np.zeros((len(texts), len(self.languages) + 1))
        np.add.at(
            letters_by_lang,
            (text_indices, states),
            np.add.reduceat(letter_counts * script_matches, starts),
        )
        total_letters = np.bincount(
            text_indices, np.add.reduceat(letter_counts, starts), len(texts)
        )

        lang_codes = pa.array([*self.languages, UNDETERMINED])
        top_lang = np.where(
            total_letters > 0, letters_by_lang.argmax(axis=1), len(self.languages)
        )
        char_offsets = words.character_spans(
            alpha_positions[starts], alpha_positions[ends - 1]
        )
        spans = pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)).astype(np.int32),
            pa.StructArray.from_arrays(
                [*map(pa.array, char_offsets), lang_codes.take(states)], _SPAN_FIELDS
            ),
        )
        scores = pa.array(letters_by_lang.max(axis=1) / np.maximum(total_letters, 1))
        ratios = np.bincount(
            text_indices,
            np.add.reduceat(self._word_ratios(features, labels, word_ids), starts),
            len(texts),
        )
        fields = {
            "lang": lang_codes.take(top_lang),
            "score": scores,
            "spans": spans,
            "evidence": ratios / np.maximum(total_letters, 1),
        }
        return pa.record_batch(fields).to_struct_array()

    @cached_property
    def _script_table(self) -> np.ndarray:
        return script_table()

    def _word_ratios(
        self, features: _WordFeatures, labels: np.ndarray, word_ids: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio of each word under its assigned language."""
        ratios = np.zeros((len(self.languages), len(features.letters)), np.float32)
        for language in np.flatnonzero(np.bincount(labels)):
            for buckets, word_indices in features.grams[_EVIDENCE_NGRAM_ORDER - 1 :]:
                ratios[language] += np.bincount(
                    word_indices,
                    self.log_ratios[language].take(buckets),
                    ratios.shape[1],
                )
        return ratios[labels, word_ids]

    def _word_scores(self, features: _WordFeatures) -> np.ndarray:
        """Return log-likelihoods by language and word. If no language uses a script, all languages are candidates."""
        allowed = (self.candidates | ~self.candidates.any(axis=0))[:, features.scripts]
        scores = np.full(allowed.shape, -np.inf, np.float32)
        for language in np.flatnonzero(allowed[:, features.letters > 0].any(axis=1)):
            log_probs = self.log_probabilities[language]
            sums = sum(
                np.bincount(word_indices, log_probs.take(buckets), allowed.shape[1])
                for buckets, word_indices in features.grams
            )
            np.copyto(
                scores[language], sums / _MAX_NGRAM_ORDER, where=allowed[language]
            )
        return scores


def script_table() -> np.ndarray:
    """Build a lookup table from code point to 1-based script id, with 0 for non-letters."""
    table = np.full(0x110000, _OTHER_SCRIPT, np.uint8)
    for script, blocks in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in blocks:
            table[first : last + 1] = script
    table[~np.char.isalpha(np.arange(len(table), dtype="<u4").view("<U1"))] = _NO_LETTER
    return table


class _WordFeatures:
    """Letter count, dominant script and hashed n-grams for each word in a vocabulary.

    ``grams`` holds one pair of arrays per n-gram order: the hash buckets and the indices of their source words.
    """

    def __init__(self, vocabulary: list[bytes], table: np.ndarray):
        joined = b" ".join([b"", *vocabulary, b""]).decode(errors="replace").lower()
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        scripts = table[code_points]
        is_letter = scripts != _NO_LETTER
        word_indices = np.cumsum(code_points == 0x20, dtype=np.int32) - 1
        script_counts = np.bincount(
            word_indices[is_letter] * _NUM_SCRIPTS + scripts[is_letter],
            minlength=len(vocabulary) * _NUM_SCRIPTS,
        )
        script_counts = script_counts.reshape(-1, _NUM_SCRIPTS)
        self.letters = script_counts.sum(axis=1)
        self.scripts = script_counts.argmax(axis=1)

        # Non-letters act as word boundaries and may only appear at the start or end of an n-gram.
        symbols = np.where(is_letter, code_points, 0x20).astype(np.uint64)
        hashes = symbols * _HASH_MULTIPLIER
        inner_letters = np.ones(len(code_points), bool)
        self.grams = [(_hash_to_buckets(hashes[is_letter]), word_indices[is_letter])]
        for offset in range(1, _MAX_NGRAM_ORDER):
            hashes = (hashes[:-1] + symbols[offset:]) * _HASH_MULTIPLIER
            inner_letters = inner_letters[:-1] & (
                offset == 1 or is_letter[offset - 1 : -1]
            )
            is_valid = inner_letters if offset > 1 else is_letter[:-1] | is_letter[1:]
            self.grams.append(
                (
                    _hash_to_buckets(hashes[is_valid]),
                    word_indices[: len(hashes)][is_valid],
                )
            )


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _NGRAM_HASH_BITS)).astype(np.int32)


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield sparse feature counts per language: n-gram buckets first, followed by word counts per script."""
    table = script_table()
    counts = defaultdict(lambda: np.zeros(_NGRAM_BUCKETS + _NUM_SCRIPTS))
    for batch in iter_text_chunks(batches):
        for language in pc.unique(batch["lang"]).to_pylist():
            words = Words(batch["text"].filter(pc.equal(batch["lang"], language)))
            features = _WordFeatures(words.vocabulary, table)
            word_counts = np.bincount(words.ids) * (features.letters > 0)
            for buckets, word_indices in features.grams:
                counts[language][:_NGRAM_BUCKETS] += np.bincount(
                    buckets, word_counts.take(word_indices), _NGRAM_BUCKETS
                )
            counts[language][_NGRAM_BUCKETS:] += np.bincount(
                features.scripts, word_counts, _NUM_SCRIPTS
            )
    for language, lang_counts in counts.items():
        feature_ids = np.flatnonzero(lang_counts).astype(np.int32)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(feature_ids)),
                "feature": feature_ids,
                "count": lang_counts[feature_ids].astype(np.int64),
            }
        )


def viterbi_spans(
    scores: np.ndarray, ids: np.ndarray, bounds: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, end and state of each span on the Viterbi path of each ``ids[bounds[i]:bounds[i + 1]]``.

    ``scores[state, id]`` is a word's emission score, and every state transition costs ``penalty``. All texts
    are decoded as one batch, sorted by descending length, so each time step takes a few vectorized operations.
    """
    if not len(ids):
        return ids, ids, ids
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    text_starts = bounds[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
    step_offsets = sizes_to_offsets(batch_sizes)
    positions = text_starts[
        np.arange(len(ids)) - np.repeat(step_offsets[:-1], batch_sizes)
    ] + np.repeat(np.arange(len(batch_sizes)), batch_sizes)

    # Forward pass: each column ends up holding the best path score per state, relative to the best state.
    trellis = np.take(scores, ids[positions], axis=1)
    previous = np.zeros((len(scores), len(order)), scores.dtype)
    for start, batch_size in zip(step_offsets.tolist(), batch_sizes.tolist()):
        current = trellis[:, start : start + batch_size]
        current += np.maximum(previous[:, :batch_size], -penalty)
        current -= current.max(axis=0)
        previous = current
    position_to_column = np.empty_like(positions)
    position_to_column[positions] = np.arange(len(ids))

    # Backtrack: a span starts at the beginning of a text, or after its state trails the best by more than the penalty.
    is_span_start = np.roll(
        np.take(trellis < -penalty, position_to_column, axis=1), 1, axis=1
    )
    is_span_start[:, text_starts] = True
    start_indices = np.flatnonzero(is_span_start)
    ends, spans = bounds[order + 1], []
    while len(ends):
        states = trellis[:, position_to_column[ends - 1]].argmax(axis=0)
        starts = start_indices[
            np.searchsorted(start_indices, states * len(ids) + ends) - 1
        ] - states * len(ids)
        spans.append(np.stack([starts, ends, states]))
        ends = starts[starts > text_starts]
        text_starts = text_starts[starts > text_starts]
    spans = np.concatenate(spans, axis=1)
    return tuple(spans[:, np.argsort(spans[0])])


def fit(labelled_df: DataFrame) -> LanguageModel:
    """Train an n-gram model on ``text, lang`` rows. Rows with no label or no letters are ignored.

    The driver collects one count per language and hash bucket, regardless of corpus size. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    if (
        len(labelled_df.select("lang").dropna().distinct().take(MAX_LANGUAGES + 1))
        > MAX_LANGUAGES
    ):
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    train_df = ensure_parallelism(
        labelled_df.filter("lang IS NOT NULL AND text IS NOT NULL").select(
            "text", "lang"
        )
    )
    feature_counts = (
        train_df.mapInArrow(_count_features, "lang string, feature int, count long")
        .groupBy("lang", "feature")
        .agg(*aliased_columns(count="sum(count)"))
        .toArrow()
    )
    languages = sorted(pc.unique(feature_counts["lang"]).to_pylist())
    counts = np.zeros((len(languages), _NGRAM_BUCKETS + _NUM_SCRIPTS))
    lang_indices = pc.index_in(
        feature_counts["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, feature_counts["feature"].to_numpy()] = feature_counts[
        "count"
    ].to_numpy()
    ngram_probs, script_shares = (
        part / part.sum(axis=1, keepdims=True)
        for part in np.hsplit(counts, [_NGRAM_BUCKETS])
    )
    candidates = script_shares >= _MIN_SCRIPT_SHARE
    log_probabilities = np.log(
        (1 - _SMOOTHING) * ngram_probs + _SMOOTHING / _NGRAM_BUCKETS
    ).astype(np.float32)
    # Witten-Bell-style smoothing: unseen n-grams are penalized less for languages with fewer training words.
    n_distinct_ngrams = np.count_nonzero(ngram_probs, axis=1, keepdims=True)
    unseen_mass = np.maximum(
        n_distinct_ngrams
        / (n_distinct_ngrams + counts[:, _NGRAM_BUCKETS:].sum(axis=1, keepdims=True)),
        _SMOOTHING,
    )
    log_ratios = np.log(
        (1 - unseen_mass) * ngram_probs * _NGRAM_BUCKETS + unseen_mass
    ).astype(np.float32)
    return LanguageModel(languages, log_probabilities, log_ratios, candidates)


def detect(
    spark: SparkSession,
    model: LanguageModel,
    text: Column | str,
    switch_penalty: float = 12.0,
) -> Column:
    """Return ``lang, score, spans, evidence`` for each full text, as a struct column to avoid name collisions.

    ``spans`` lists the monolingual segments, with offsets in code points. ``lang`` is the language with the
    most letters, with ties broken alphabetically. ``score`` is the fraction of all letters that are both in
    that language's spans and in one of its scripts. ``evidence`` is the per-letter log-likelihood ratio of the
    spans' languages against random letters; it is negative for gibberish and unknown languages. Null texts and
    texts with no letters return ``und`` with zero scores, as do all texts if the model has no languages.
    """
    model_bc = broadcast_with_code(spark, model)
    chunk_bytes = _CHUNK_BUDGET // max(len(model.languages), 4)

    @F.arrow_udf(DETECTION_SCHEMA)
    def detect_language(texts: pa.Array) -> pa.Array:
        bounds = chunk_bounds(texts, chunk_bytes)
        return pa.concat_arrays(
            [
                model_bc.value.label(texts[start:end], switch_penalty)
                for start, end in bounds
            ]
        )

    return detect_language(text)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id, lang, score, spans, evidence`` for every row, as defined by :func:`detect`.

    Texts are never truncated. Duplicate rows and rows with a null id are preserved, and other
    columns are ignored. Empty input returns an empty result.
    """
    texts_df = ensure_parallelism(docs.select("doc_id", "text"))
    return texts_df.select(
        "doc_id", detect(docs.sparkSession, model, "text").alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    min_evidence: float = -0.5,
) -> DataFrame:
    """Keep rows where one known language accounts for at least ``min_score`` of the letters, preserving all columns.

    Rows below ``min_evidence`` are also dropped, as they are much closer to random letters than to a known language.
    """
    detection = detect(docs.sparkSession, model, "text")
    is_known = (detection["lang"] != UNDETERMINED) & (
        detection["evidence"] >= min_evidence
    )
    return ensure_parallelism(docs).filter(is_known & (detection["score"] >= min_score))
