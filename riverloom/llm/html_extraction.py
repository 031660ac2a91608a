"""Extracts the main text of web pages by inferring each host's template (Arasu and Garcia-Molina, 2003).

Tokens with the same occurrence count in every page of a host come from the same part of its
template and form an equivalence class. A class is valid if its tokens appear in a consistent order and
it nests within the other classes. The gaps between the tokens of valid classes are slots. The article is
located from the slots that hold the headline and the most prose across the host; see :mod:`html_article`.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from riverloom.llm.html_article import select_article_blocks
from riverloom.llm.html_tokens import Token, tokenize
from riverloom.llm.words import chunk_bounds, to_utf8_bytes
from riverloom.operators.skew import lookup_join
from riverloom.runtime import (
    CheckpointedTable,
    aliased_columns,
    save,
    ensure_parallelism,
)

_HOST_SQL = r"nullif(lower(regexp_extract(url, r'^\s*(?:[\w+.-]+:)?//(?:[^/?#]*@)?([^/?#:\s]*)', 1)), '')"

# Minimum fraction of pages that must agree on a class's layout, so a few malformed pages don't invalidate it.
_MIN_AGREEMENT = 0.9

# Broadcast templates up to this measured size to avoid shuffling the pages.
_BROADCAST_BYTES = 16 << 20

_OUTLINE_SCHEMA = "page_id long, host string, roles array<long>, nth array<int>, regions array<long>, prose array<int>"
_LAYOUT_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "class": pa.int64(),
        "parent": pa.int64(),
        "roles": pa.list_(pa.int64()),
    }
    | dict.fromkeys(["place", "pages", "times", "prose"], pa.int64())
)
_SLOT_TYPE = pa.struct({"slot": pa.int64(), "text": pa.string(), "main": pa.bool_()})


def deduce_templates(pages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Return the valid, nested equivalence classes of each host as ``host, class, parent, roles, prose``.

    ``roles`` lists the tokens of a class in order; each role also identifies the slot that follows it.
    ``parent`` is the slot that contains the class, or 0 at the top level. For each token that opens a
    region, ``prose`` is the mean number of page-specific prose characters in that region.

    A class must occur in at least two pages and in at least ``min_share`` of the host's pages, which bounds
    template size relative to the mean page size. A host's pages are never collected into one task, since
    all counts are sums that support partial aggregation.
    """
    pages_with_host = _with_host(pages).where("host IS NOT NULL")
    outlines = save(pages_with_host.mapInArrow(_outline_pages, _OUTLINE_SCHEMA)).df
    candidates = _equivalence_classes(outlines, min_share).groupBy("host")
    candidates = _save_broadcastable(
        candidates.agg(
            *aliased_columns(classes="collect_list(struct(class, support, roles))")
        )
    )
    layout_cols = ("host", "class", "parent", "roles")
    return (
        lookup_join(outlines, candidates, "host")
        .mapInArrow(_collect_layout_stats, from_arrow_schema(_LAYOUT_SCHEMA))
        .groupBy(*layout_cols, "place")
        .agg(*aliased_columns(pages="sum(pages)", prose="sum(prose) / sum(times)"))
        .groupBy(*layout_cols)
        .agg(
            *aliased_columns(
                pages="max(pages)",
                by_place="map_from_entries(collect_list(struct(place, prose)))",
            )
        )
        .selectExpr(
            *layout_cols,
            "pages",
            "transform(roles, (role, place) -> coalesce(by_place[place], 0)) AS prose",
        )
        .selectExpr(
            "*",
            "sum(pages) OVER (PARTITION BY host, class, roles, parent IS NULL) AS agreeing",
        )
        .groupBy("host", "class")
        .agg(
            *aliased_columns(
                usual="max(struct(agreeing, pages, parent, roles, prose))",
                support="sum(pages)",
            )
        )
        .where(
            f"usual.parent IS NOT NULL AND usual.agreeing >= {_MIN_AGREEMENT} * support"
        )
        .select("host", "class", "usual.parent", "usual.roles", "usual.prose")
    )


def extract_slots(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return ``page_id, url, slots``, listing each article block and non-template block with its slot."""
    templates_by_host = _save_broadcastable(
        templates.groupBy("host").agg(
            *aliased_columns(template="collect_list(struct(parent, roles, prose))")
        )
    )
    return lookup_join(_with_host(pages), templates_by_host, "host", "left").mapInArrow(
        _fill_slots,
        "page_id long, url string, slots array<struct<slot: long, text: string, main: boolean>>",
    )


def extract_main_text(pages: DataFrame, min_share: float = 0.02) -> DataFrame:
    """Extract the main text of each ``page_id, url, html`` row and return ``page_id, url, text``.

    Article blocks are separated by blank lines. A page that has no URL or is the only page of its host is
    treated as a single slot, and its article is located from its own headline and prose. If regions have
    equal amounts of prose, the first is chosen.

    Null or empty HTML produces empty text, and long HTML is never truncated. Duplicate rows and rows with a
    null id are preserved, empty input produces empty output, and extra columns are ignored.
    """
    slots_df = extract_slots(pages, deduce_templates(pages, min_share))
    return slots_df.selectExpr(
        "page_id",
        "url",
        r"array_join(filter(slots, slot -> slot.main).text, '\n\n') AS text",
    )


def _with_host(pages: DataFrame) -> DataFrame:
    return ensure_parallelism(
        pages.selectExpr(
            "bigint(page_id) AS page_id", "url", "html", f"{_HOST_SQL} AS host"
        )
    )


def _save_broadcastable(df: DataFrame) -> CheckpointedTable:
    return save(df).allowing(_BROADCAST_BYTES)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[list[Token]]]]:
    for batch in batches:
        for start, end in chunk_bounds(batch["html"]):
            chunk = batch[start:end]
            yield chunk, (
                tokenize(html.decode(errors="replace"))
                for html in to_utf8_bytes(chunk["html"])
            )


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the token structure of each page without its text. ``nth`` is each token's running occurrence count."""
    for batch, pages in _tokenize_batches(batches):
        roles = []
        nth = []
        regions = []
        prose_chars = []
        offsets = [0]
        for tokens in pages:
            role_counts: dict[int, int] = {}
            for token in tokens:
                role_counts[token.role] = count = role_counts.get(token.role, 0) + 1
                roles.append(token.role)
                nth.append(count)
                regions.append(token.element.container.role)
                prose_chars.append(
                    token.prose_chars if token.text and token.element.tag != "h1" else 0
                )
            offsets.append(len(roles))
        outline = batch.select(["page_id", "host"])
        for name, values in (
            ("roles", roles),
            ("nth", nth),
            ("regions", regions),
            ("prose", prose_chars),
        ):
            value_type = pa.int64() if name in ("roles", "regions") else pa.int32()
            outline = outline.append_column(
                name, pa.ListArray.from_arrays(offsets, pa.array(values, value_type))
            )
        yield outline


def _equivalence_classes(outlines: DataFrame, min_share: float) -> DataFrame:
    """Group frequent tokens by occurrence vector, using a sum of hashes as the vector's fingerprint.

    A class must contain at least one element, detected by the negative role of its end tag. Repeated text
    on its own, such as a paragraph quoted by many articles, is treated as content.
    """
    page_counts = outlines.groupBy("host").agg(*aliased_columns(host_pages="count(1)"))
    return (
        outlines.selectExpr(
            "page_id", "host", "inline(arrays_zip(roles, nth)) AS (role, nth)"
        )
        .groupBy("host", "role")
        .agg(
            *aliased_columns(
                support="count_if(nth = 1)",
                vector="sum(shiftright(xxhash64(page_id, nth), 28))",
            )
        )
        .where("support > 1")
        .groupBy("host", "support", "vector")
        .agg(*aliased_columns(roles="collect_list(role)"))
        .join(page_counts, "host")
        .where(f"support >= {min_share} * host_pages AND array_min(roles) < 0")
        .selectExpr("host", "xxhash64(support, vector) AS class", "support", "roles")
    )


@dataclass
class _ClassOccurrence:
    """The tokens of one class in one page. ``parent`` is None if the class is out of order or improperly nested."""

    parent: int | None
    roles: list[int] = field(default_factory=list)


def _find_class_occurrences(
    roles: list[int], class_by_role: dict[int, dict]
) -> dict[int, _ClassOccurrence]:
    """Track class nesting in a page with a stack. If two classes overlap, invalidate the one with lower support."""
    occurrences: dict[int, _ClassOccurrence] = {}
    stack: list[dict] = []
    for role in roles:
        if (current := class_by_role.get(role)) is None:
            continue
        slot = occurrences[stack[-1]["class"]].roles[-1] if stack else 0
        occurrence = occurrences.setdefault(current["class"], _ClassOccurrence(slot))
        if len(occurrence.roles) % len(current["roles"]) == 0:
            stack.append(current)
        elif stack[-1] is not current:
            for overlapping in stack[stack.index(current) + 1 :]:
                invalid_class = min(
                    current,
                    overlapping,
                    key=lambda c: (c["support"], len(c["roles"]), c["class"]),
                )
                occurrences[invalid_class["class"]].parent = None
            stack.append(stack.pop(stack.index(current)))
        occurrence.roles.append(role)
        if len(occurrence.roles) % len(current["roles"]) == 0:
            stack.remove(current)
    return occurrences


def _collect_layout_stats(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count pages per class layout (token order and parent), and sum the prose characters in each of its regions."""
    for batch in batches:
        page_counts, occurrence_counts, prose_chars = Counter(), Counter(), Counter()
        classes_by_host: dict[str, dict[int, dict]] = {}
        outlines = zip(
            *(
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("host", "roles", "regions", "prose")
            )
        )
        for row_idx, (host, *outline) in enumerate(outlines):
            if host not in classes_by_host:
                classes_by_host[host] = {
                    role: c
                    for c in batch["classes"][row_idx].as_py()
                    for role in c["roles"]
                }
            class_by_role, (roles, regions, sizes) = classes_by_host[host], (
                values.tolist() for values in outline
            )
            layouts = {}
            for class_id, occurrence in _find_class_occurrences(
                roles, class_by_role
            ).items():
                order = occurrence.roles[
                    : len(class_by_role[occurrence.roles[0]]["roles"])
                ]
                repeats = len(occurrence.roles) // len(order)
                parent = (
                    occurrence.parent if order * repeats == occurrence.roles else None
                )
                layouts[class_id] = layout = (host, class_id, parent, tuple(order))
                page_counts[layout] += 1
                occurrence_counts[layout] += repeats
            for role, region, size in zip(roles, regions, sizes):
                if size and role not in class_by_role and region in class_by_role:
                    prose_chars[layouts[class_by_role[region]["class"]], region] += size
        rows = [
            (
                *layout,
                position,
                page_counts[layout],
                occurrence_counts[layout],
                prose_chars[layout, role],
            )
            for layout in page_counts
            for position, role in enumerate(layout[-1])
            if position == 0 or prose_chars[layout, role]
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(_LAYOUT_SCHEMA))
        )


class _Template:
    """One host's template: the slot that follows each template token and the mean prose length of each region."""

    def __init__(self, classes: list[dict]):
        self._slot_after = {role: role for c in classes for role in c["roles"]}
        self._slot_after |= {c["roles"][-1]: c["parent"] for c in classes}
        self._prose = {
            role: mean_chars
            for c in classes
            for role, mean_chars in zip(c["roles"], c["prose"])
        }
        # Pages that differ by at most a headline are duplicates, so their shared text is content, not template.
        if not any(self._prose.values()):
            self._slot_after, self._prose = {}, {}

    def slots(self, tokens: list[Token]) -> list[tuple[int, str, bool]]:
        article_positions = select_article_blocks(
            [token for token in tokens if token.text], self._slot_after, self._prose
        )
        entries, slot = [], 0
        for token in tokens:
            if token.text and (
                token.place in article_positions or token.role not in self._slot_after
            ):
                entries.append((slot, token.text, token.place in article_positions))
            slot = self._slot_after.get(token.role, slot)
        return entries


def _fill_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, pages in _tokenize_batches(batches):
        templates: dict[str | None, _Template] = {}
        page_slots = []
        for row_idx, (host, tokens) in enumerate(zip(batch["host"].to_pylist(), pages)):
            if host not in templates:
                templates[host] = _Template(batch["template"][row_idx].as_py() or [])
            page_slots.append(templates[host].slots(tokens))
        yield batch.select(["page_id", "url"]).append_column(
            "slots", pa.array(page_slots, pa.list_(_SLOT_TYPE))
        )
