"""A positional inverted index in Parquet, with phrase and proximity search in built-in Spark SQL.

The index is partitioned by document, as in a search engine: each file is a segment that holds the
postings of a subset of documents, clustered by term. Building it requires no shuffle, and the posting
list of a very frequent term is spread across all segments.

As in a next-word index (Williams, Zobel and Bahle, 2004), each posting also stores a short hash of the
following words. This prunes the posting list of a phrase's rarest term before any other list is read, even
when all terms are common, such as digits.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverloom.operators.skew import lookup_join
from riverloom.runtime import (
    CheckpointedTable,
    aliased_columns,
    save,
    new_scratch_path,
    ensure_parallelism,
)

# A word is a run of ASCII letters, ASCII digits and non-ASCII characters.
_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), r'[\p{Alnum}\P{ASCII}]+', 0)"

# Only A-Z are lowercased. On pure ASCII, lower() is equivalent to translate() and much faster.
_TERM_SQL = f"if(octet_length(word) = length(word), lower(word), translate(word, '{ascii_uppercase}', '{ascii_lowercase}'))"

TERMS_SQL = f"transform({_WORDS_SQL}, word -> {_TERM_SQL})"

# Broadcast tables up to this measured size, since the alternative is to shuffle the postings.
BROADCAST_BYTES = 16 << 20

# Number of a phrase's rarest terms that a proximity search intersects before reading the longer posting lists.
_ANCHOR_TERMS = 2

# Number of following words hashed into a posting's context, at four bits each.
_CONTEXT_WORDS = 4


@dataclass(frozen=True)
class PositionalIndex:
    """An index with one ``doc_id, position, term, context`` posting per word, plus an empty end-of-document term."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str | None = None) -> PositionalIndex:
        """Index every word of ``doc_id, text`` into the new directory ``path``, which defaults to a scratch path.

        Null or empty text has no words, and long text is never truncated. Rows with a null id are
        dropped, and other columns are ignored.
        """
        path = path or new_scratch_path(docs.sparkSession, "postings")
        texts = ensure_parallelism(
            docs.filter("doc_id IS NOT NULL").selectExpr(
                "bigint(doc_id) AS doc_id", "text"
            )
        )
        words = texts.selectExpr("doc_id", f"array_append({_WORDS_SQL}, '') AS words")
        postings = words.selectExpr(
            "*", "posexplode_outer(words) AS (position, word)"
        ).selectExpr(
            "doc_id",
            "position",
            f"{_TERM_SQL} AS term",
            f"{_context_sql('words', 'position')} AS context",
        )
        # Sorting by hash clusters each term's postings in half the time of a string sort.
        postings.sortWithinPartitions(F.xxhash64("term")).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an existing index."""
        return cls(
            spark.read.schema(
                "doc_id long, position int, term string, context int"
            ).parquet(path)
        )

    def lengths(self) -> DataFrame:
        """Return one ``doc_id, n_words`` row per indexed document."""
        return (
            self.postings.filter("term = ''")
            .groupBy("doc_id")
            .agg(*aliased_columns(n_words="bigint(max(position))"))
        )

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return ``phrase_id, doc_id, first, last, exact`` for every occurrence of each ``phrase_id, terms`` row.

        The rarest term of a phrase (the first, on a tie) anchors the expected positions of the others. Each term
        must occur within ``slop`` words of its expected position; ``exact`` is true if all are exactly there.
        ``first`` and ``last`` are the lowest and highest matched positions. A phrase with no terms matches nothing.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrase_terms = self._rarest_first(phrases)
        candidates = _save_broadcastable(
            self._intersect_leading(phrase_terms, slop)
            if slop
            else self._probe_leading(phrase_terms)
        )
        expected_positions = (
            lookup_join(candidates.df, phrase_terms, "phrase_id")
            .selectExpr("*", f"explode({_slop_offsets_sql(slop)}) AS shift")
            .selectExpr("*", "start + offset + shift AS position")
        )
        matches = self._postings_in(candidates, phrase_terms).join(
            expected_positions, ["doc_id", "position", "term"]
        )
        occurrence_keys = ["phrase_id", "doc_id", "start", "length"]
        return (
            matches.repartition(*occurrence_keys)
            .groupBy(*occurrence_keys, "offset")
            .agg(
                *aliased_columns(
                    position="min_by(position, 2 * abs(shift) + int(shift > 0))",
                    error="min(abs(shift))",
                )
            )
            .groupBy(*occurrence_keys)
            .agg(
                *aliased_columns(
                    found="count(1)",
                    first="min(position)",
                    last="max(position)",
                    exact="max(error) = 0",
                )
            )
            .filter("found = length")
            .select("phrase_id", "doc_id", "first", "last", "exact")
        )

    def _rarest_first(self, phrases: DataFrame) -> CheckpointedTable:
        """Return ``phrase_id, length, offset, term, wanted, rarity`` for phrases whose terms are all in the index."""
        phrase_terms = phrases.selectExpr(
            "phrase_id",
            "terms",
            "size(terms) AS length",
            "posexplode(terms) AS (offset, term)",
        )
        phrase_terms = phrase_terms.selectExpr(
            "* EXCEPT (terms)", f"{_context_sql('terms', 'offset')} AS wanted"
        )
        terms = _save_broadcastable(
            phrase_terms.filter("term <> ''").select("term").distinct()
        )
        postings = (
            self.postings.join(terms.side(), "term", "left_semi")
            if terms.is_small()
            else self.postings
        )
        term_counts = postings.groupBy("term").agg(
            *aliased_columns(frequency="count(1)")
        )
        frequencies = _save_broadcastable(term_counts.join(terms.side(), "term"))
        window_sql = (
            "OVER (PARTITION BY phrase_id ORDER BY frequency NULLS FIRST, offset)"
        )
        return _save_broadcastable(
            lookup_join(phrase_terms, frequencies, "term", "left")
            .selectExpr(
                "*",
                f"row_number() {window_sql} AS rarity",
                f"first(frequency) {window_sql} AS least",
            )
            .filter("least IS NOT NULL")
            .select("phrase_id", "length", "offset", "term", "wanted", "rarity")
        )

    def _probe_leading(self, phrase_terms: CheckpointedTable) -> DataFrame:
        """Return ``doc_id, phrase_id, start`` for postings that match a phrase's anchor term and its context.

        The anchor is the rarest of the terms that have the most following context words in the phrase.
        """
        context_size_sql = f"least(length - 1 - offset, {_CONTEXT_WORDS})"
        anchor_sql = f"min_by(struct(offset, term, wanted, shiftleft(1, 4 * {context_size_sql}) - 1 AS mask), struct(-{context_size_sql}, rarity))"
        anchors = (
            phrase_terms.df.groupBy("phrase_id")
            .agg(*aliased_columns(lead=anchor_sql))
            .select("phrase_id", "lead.*")
        )
        anchors = save(anchors, masks="collect_set(mask)").allowing(BROADCAST_BYTES)
        postings = self.postings
        if anchors.is_small("term"):
            postings = postings.join(anchors.side("term"), "term", "left_semi")
        with_mask = postings.withColumn(
            "mask", F.explode(F.lit(anchors.metrics["masks"] or [0]))
        )
        with_join_keys = with_mask.selectExpr(
            "doc_id", "position", "term", "mask", "context & mask AS wanted"
        )
        matches = lookup_join(with_join_keys, anchors, ["term", "mask", "wanted"])
        return matches.selectExpr("doc_id", "phrase_id", "position - offset AS start")

    def _intersect_leading(
        self, phrase_terms: CheckpointedTable, slop: int
    ) -> DataFrame:
        """Return ``doc_id, phrase_id, start`` where the rarest terms' posting lists, aligned by offset, intersect."""
        anchors = phrase_terms.narrowed(
            phrase_terms.df.filter(f"rarity <= {_ANCHOR_TERMS}")
        )
        return (
            lookup_join(self.postings, anchors, "term")
            .selectExpr("*", f"explode({_slop_offsets_sql(slop)}) AS shift")
            .groupBy(
                "doc_id",
                "phrase_id",
                "length",
                *aliased_columns(start="position - offset - shift"),
            )
            .agg(*aliased_columns(seen="bit_or(shiftleft(1, rarity))"))
            .filter(f"bit_count(seen) = least(length, {_ANCHOR_TERMS})")
            .select("doc_id", "phrase_id", "start")
        )

    def _postings_in(
        self, candidates: CheckpointedTable, phrase_terms: CheckpointedTable
    ) -> DataFrame:
        """Prefilter the postings by document and term before any shuffle, where the keys are small enough to broadcast."""
        postings = self.postings
        for table, column in ((candidates, "doc_id"), (phrase_terms, "term")):
            filter_keys = (
                table
                if table.is_small(column)
                else _save_broadcastable(table.df.select(column).distinct())
            )
            if filter_keys.is_small(column):
                postings = postings.join(filter_keys.side(column), column, "left_semi")
        return postings


def _save_broadcastable(df: DataFrame) -> CheckpointedTable:
    return save(df).allowing(BROADCAST_BYTES)


def _context_sql(words: str, place: str) -> str:
    """Build SQL for the context hash at a position. It uses the low bits of first characters, so it is case-insensitive."""
    next_words = (f"get({words}, {place} + {i + 1})" for i in range(_CONTEXT_WORDS))
    word_hashes = (
        f"coalesce((ascii({word}) + 5 * octet_length({word})) & 15, 0)"
        for word in next_words
    )
    return " | ".join(
        f"shiftleft({word_hash}, {4 * i})" for i, word_hash in enumerate(word_hashes)
    )


def _slop_offsets_sql(slop: int) -> str:
    return f"if(rarity = 1, array(0), sequence({-slop}, {slop}))"
