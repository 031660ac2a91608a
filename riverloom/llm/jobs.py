"""Jobs that run each operator with production settings on a directory of input tables.

Reports contain only a few columns, mostly counts and digests, so that runs can be compared and audited.
Pipeline stages take the output documents of the previous stage as their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverloom.llm import (
    chat,
    decontamination,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    simhash,
)
from riverloom.llm.exact_dedup import group_exact_duplicates
from riverloom.llm.html_extraction import extract_main_text
from riverloom.llm.nearest_neighbours import nearest_neighbours
from riverloom.llm.positional_index import PositionalIndex
from riverloom.llm.substring_dedup import remove_repeated_substrings
from riverloom.llm.token_alignment import (
    align_tokens,
    pair_counts,
    with_link_statistics,
)
from riverloom.llm.tokenization import tokenize_documents, resolve_tokenizer_path
from riverloom.llm.warc_reader import read_warc
from riverloom.llm.warc_writer import parse_page_id, write_warc
from riverloom.runtime import new_scratch_path
from riverloom.sources.tables import read_table

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")

# Hold out 25% of the documents from training so that the language model's accuracy can be measured.
IS_HELD_OUT = "crc32(string(doc_id)) % 4 = 2"


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word windows duplicated from an earlier document, and hash the remaining text."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), window_words=50
    )
    return deduped_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing the site template and other boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and near-duplicate group (Hamming distance <= 2)."""
    groups_df = simhash.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on 75% of the documents and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    return language_id.identify_languages(docs, _fit_language_model(docs)).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "lang AS lang_pred",
        "score",
        "size(spans) AS n_spans",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that match 13-word benchmark windows, flagging an overlap of 5% or more."""
    index = PositionalIndex.build(read_table(spark, data_dir, "documents"))
    return decontamination.compute_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def packing_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize all documents and return the position of each chunk in the packed 4,096-token sequences."""
    return pack_documents(
        spark, read_table(spark, data_dir, "documents"), data_dir, tokenizer_dir
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack all documents, returning the assembled sequences with their document offsets."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    chunks_df = tokenize_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.assemble_sequences(packing.pack(chunks_df, SEQUENCE_TOKENS))


def archive_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing duplicate payloads as revisit records, and return the records read back."""
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=0)
    return read_warc(spark, archive_dir).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training example, with its loss mask, for each assistant reply in each conversation."""
    return chat.expand_prefix_targets(read_table(spark, data_dir, "conversations"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated runs of three or more lines, returning each document's text and removed line count."""
    deduped_df = line_dedup.remove_repeated_runs(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.selectExpr(
        "doc_id", "n_lines", "size(removed_lines) AS n_removed", "text"
    )


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 5 nearest neighbours by cosine similarity for each vector whose id is a multiple of 50."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df.filter("vec_id % 50 = 0"), embeddings_df, k=5
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep, which is the group's largest."""
    digest = F.expr("sha2(coalesce(text, ''), 256) AS text_sha256")
    return group_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest", carry=[digest]
    )


def alignment_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens and add link frequency statistics."""
    aligned_df = _align_documents(spark, data_dir, tokenizer_dir)
    hashed_df = aligned_df.selectExpr(
        "* EXCEPT (groups)", "if(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    return with_link_statistics(hashed_df).selectExpr(
        "* EXCEPT (groups_sha256)", "groups_sha256"
    )


def token_pair_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count overlaps between byte-level and SentencePiece tokens, and flag each SentencePiece token's best match."""
    return pair_counts(_align_documents(spark, data_dir, tokenizer_dir))


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents for each benchmark item, ranked by lexical relevance."""
    docs = read_table(spark, data_dir, "documents")
    queries = read_table(spark, data_dir, "benchmark")
    return lexical_search.search(
        docs,
        queries,
        k=10,
        scoring=lexical_search.Scoring(saturation=8, length_weight=90),
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: drop documents that have no known dominant language, such as gibberish.

    Null and empty texts are dropped, as are texts tied between languages. All other rows, including
    duplicates, pass through unchanged regardless of length or schema. If there is no labelled text to
    train on, every row is dropped. Empty input returns an empty result.
    """
    return language_id.filter_by_language_score(docs, _fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: remove repeated runs of lines and drop documents that become blank as a result.

    ``n_chars`` is updated to match the new text, and all other columns pass through. Null and empty texts
    are kept, duplicate rows get the same result, and rows with a null id are dropped. Empty input returns
    an empty result. Texts are never truncated.
    """
    deduped_df = line_dedup.remove_repeated_runs(docs, drop_emptied=True)
    updated_cols = {"text": deduped_df["text"]}
    if "n_chars" in docs.columns:
        new_length = F.when(
            F.size("removed_lines") > 0,
            F.length("text").cast(docs.schema["n_chars"].dataType),
        )
        updated_cols["n_chars"] = new_length.otherwise(
            deduped_df["original"]["n_chars"]
        )
    return deduped_df.select(
        *(
            updated_cols.get(name, deduped_df["original"][name]).alias(name)
            for name in docs.columns
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: keep the first document of each SimHash group.

    Null and blank texts form one group. Duplicate rows are kept once, rows with a null id are dropped,
    and all columns pass through. Empty input returns an empty result. Texts are never truncated.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pipeline stage: drop documents contaminated by the benchmark in ``data_dir``.

    Null and empty texts count as uncontaminated. Duplicate rows are kept or dropped together, rows with a null
    id are dropped, and all columns pass through. Empty input returns an empty result. Texts are never truncated.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    )


def pack_documents(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Pipeline stage: pack documents into sequences, replacing each chunk's token ids with a checksum.

    Every row is packed; a null or empty text yields only the end-of-document token. Other columns are
    ignored, and empty input returns an empty result. Long texts are split into chunks, never truncated.
    """
    chunks_df = tokenize_documents(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return packing.pack(
        chunks_df.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"),
        SEQUENCE_TOKENS,
    )


def _align_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None
) -> DataFrame:
    tokenizer_paths = (
        resolve_tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS
    )
    return align_tokens(read_table(spark, data_dir, "documents"), *tokenizer_paths)


def _fit_language_model(docs: DataFrame) -> language_id.LanguageModel:
    return language_id.fit(docs.filter(f"NOT ({IS_HELD_OUT})"))
