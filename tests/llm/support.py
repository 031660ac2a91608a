"""Small test DataFrames and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow.parquet as pq
import xxhash

ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)

# Column names that the operators use internally.
CLASHING_COLUMNS = "anchor fingerprint original position lines score spans term length host offset start".split()


def create_documents_df(spark, texts, extra=False):
    """Create a ``doc_id, text`` DataFrame from texts or ``(doc_id, text)`` pairs. ``extra`` adds clashing columns."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)
    return with_clashing_columns(df) if extra else df


def with_clashing_columns(table):
    return table.selectExpr("*", *(f"'mine' AS {name}" for name in CLASHING_COLUMNS))


def collect_rows_by_key(table, key):
    return {row[key]: row.asDict(recursive=True) for row in table.collect()}


def read_sample_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def run_sql(sql, data_dir, *table_names):
    connection = duckdb.connect()
    for name in table_names:
        connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return sorted(connection.sql(sql).fetchall())


def get_physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def generate_random_words(count, seed):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 8))) for _ in range(count)
    ]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def reference_simhash(text, shingle_size=3):
    words = split_words((text or "").translate(ASCII_LOWERCASE_MAP))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def reference_near_duplicate_groups(texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return fingerprints, reference_connected_components(fingerprints, edges)


def reference_line_dedup(texts, min_lines=3):
    seen, result = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [] if text is None else text.split("\n")
        non_blank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        removed = set()
        for window in zip(*(non_blank_indices[offset:] for offset in range(min_lines))):
            run = tuple(lines[index].strip(" \t\r") for index in window)
            if run in seen:
                removed.update(range(window[0], window[-1] + 1))
            seen.add(run)
        result[doc_id] = text and "\n".join(
            line for index, line in enumerate(lines) if index not in removed
        )
    return result


def reference_ngram_matches(text, items, ngram_size=13):
    """Return the word positions in ``text`` covered by an item's n-gram, and the IDs of the matching items."""
    words = extract_terms(text)
    matched_positions = set()
    matched_item_ids = set()
    positions_by_word = {}
    for position, word in enumerate(words):
        positions_by_word.setdefault(word, []).append(position)
    for item_id, item_text in items:
        terms = extract_terms(item_text)
        for ngram in (
            terms[i : i + ngram_size]
            for i in range(max(len(terms) - ngram_size + 1, bool(terms)))
        ):
            for start in positions_by_word.get(ngram[0], ()):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
    return matched_positions, matched_item_ids
