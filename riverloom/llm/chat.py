r"""Formats conversations as prefix-target training examples using built-in Spark SQL functions.

A turn is rendered as ``### Role: text</turn>`` followed by a newline. Within the text, backslashes are
doubled and a backslash is inserted into every ``###`` and ``</turn>``, so content cannot inject a turn.
To unescape, remove the backslash before each escaped character.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"
ROLE_LABELS = {"system": "System", "user": "User", "assistant": "Assistant"}

# Any other role gets this prefix, so that it cannot collide with a standard label.
_CUSTOM_ROLE_PREFIX = "@"

_TARGET_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Reversibly escape the turn delimiters in ``text``."""
    backslashes_escaped = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(
        F.replace(backslashes_escaped, F.lit("</turn>"), F.lit(r"<\/turn>")),
        "#(?=##)",
        r"#\\",
    )


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def expand_prefix_targets(
    turns: DataFrame, keep_unanswered: bool = False, block_examples: int = 32
) -> DataFrame:
    """Build one training example per assistant turn from ``conv_id, turn, role, text`` rows.

    Returns ``conv_id, example, is_last, in_blocks, n_turns, text, loss_start, loss_end``. ``text`` holds
    the reply and all preceding turns. Only the reply, the code points from ``loss_start`` up to
    ``loss_end``, is trainable. With ``keep_unanswered``, a conversation that does not end in a reply
    also yields a final example with an empty loss mask, so that every turn appears in the output.

    Turns are ordered by ``turn`` with nulls last, then by role and text. A null role or text is treated
    as empty, duplicate rows are separate turns, rows with a null ``conv_id`` are dropped, empty input gives
    empty output, and other columns are ignored. Texts may have any length, but a conversation must fit in
    one row, since its last example does. Conversations with more than ``block_examples`` examples are
    split into blocks, expanded across multiple tasks and flagged ``in_blocks``.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_struct = F.struct(
        F.isnull("turn"), "turn", role.alias("role"), text.alias("text")
    )
    sorted_turns = F.sort_array(F.collect_list(turn_struct))
    grouped = (
        turns.filter("conv_id IS NOT NULL")
        .groupBy("conv_id")
        .agg(sorted_turns.alias("turns"))
    )

    end_positions = F.transform(
        "turns", lambda turn, i: F.when(turn.role == _TARGET_ROLE, i + 1)
    )
    if keep_unanswered:
        end_positions = F.array_union(end_positions, F.array(F.size("turns")))
    rendered = F.transform(
        "turns",
        lambda t: F.struct(
            _role_header(t.role).alias("header"), escape(t.text).alias("body")
        ),
    )
    conversations = grouped.select(
        "conv_id", rendered.alias("turns"), F.array_compact(end_positions).alias("ends")
    )

    is_long = F.size("ends") > block_examples
    block_ends = F.slice("ends", F.col("first") + 1, block_examples)
    blocks = (
        conversations.filter(is_long)
        .withColumn(
            "first",
            F.explode(F.sequence(F.lit(0), F.size("ends") - 1, F.lit(block_examples))),
        )
        .withColumn("turns", F.slice("turns", 1, F.array_max(block_ends)))
        .repartition("conv_id", "first")
        .withColumn("in_blocks", F.lit(True))
        .unionByName(
            conversations.filter(~is_long).withColumns(
                {"first": F.lit(0), "in_blocks": F.lit(False)}
            )
        )
    )
    examples = blocks.select("*", F.posexplode(block_ends).alias("i", "n_turns"))
    context = F.transform(
        F.slice("turns", 1, F.col("n_turns")),
        lambda t: F.concat(t.header, t.body, F.lit(TURN_END)),
    )
    last_turn = F.element_at("turns", F.col("n_turns"))
    target_length = F.when(
        last_turn.header == _role_header(F.lit(_TARGET_ROLE)), F.length(last_turn.body)
    ).otherwise(0)
    return examples.select(
        "conv_id",
        (F.col("first") + F.col("i")).alias("example"),
        (F.col("first") + F.col("i") == F.size("ends") - 1).alias("is_last"),
        "in_blocks",
        "n_turns",
        F.array_join(context, "").alias("text"),
        target_length.alias("trainable"),
    ).selectExpr(
        "* EXCEPT (trainable)",
        f"length(text) - {len(TURN_END)} - trainable AS loss_start",
        f"length(text) - {len(TURN_END)} AS loss_end",
    )


def _role_header(role: Column) -> Column:
    custom_label = F.concat(
        F.lit(_CUSTOM_ROLE_PREFIX),
        F.replace(escape(role), F.lit(ROLE_END), F.lit(r":\ ")),
    )
    return F.concat(
        F.lit(TURN_START),
        F.coalesce(_map_lookup(role, ROLE_LABELS), custom_label),
        F.lit(ROLE_END),
    )


def _map_lookup(key: Column, mapping: dict[str, str]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for pair in mapping.items() for item in pair)), key
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted example back into an array of ``role, text`` structs."""
    label_to_role = {label: role for role, label in ROLE_LABELS.items()}

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, ROLE_END, 1)
        label = F.substr(header, F.lit(len(TURN_START) + 1))
        role = F.coalesce(
            _map_lookup(label, label_to_role),
            unescape(F.substr(label, F.lit(len(_CUSTOM_ROLE_PREFIX) + 1))),
        )
        text = unescape(F.substr(turn, F.length(header) + len(ROLE_END) + 1))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(F.array_remove(F.split(formatted, TURN_END), ""), parse_turn)


def trainable_text(formatted: Column, loss_start: Column, loss_end: Column) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(F.substr(formatted, loss_start + 1, loss_end - loss_start))


def parse_examples(examples: DataFrame) -> DataFrame:
    """Parse formatted examples into one ``conv_id, turns, trained, formatted_chars`` row per conversation.

    ``turns`` is parsed from the last example, and ``trained`` concatenates the text covered by each loss
    mask, in order. This is a round-trip check of the format: both must match the original input.
    """
    reply = F.struct(
        "example",
        trainable_text(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias(
            "text"
        ),
    )
    agg_exprs = (
        parse_turns(F.max(F.when(F.col("is_last"), F.col("text")))).alias("turns"),
        F.array_join(F.sort_array(F.collect_list(reply))["text"], "").alias("trained"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    # Most conversations are still partitioned by conv_id, so aggregating them separately avoids a shuffle.
    colocated, repartitioned = (
        examples.filter(condition).groupBy("conv_id")
        for condition in ("NOT in_blocks", "in_blocks")
    )
    return colocated.agg(*agg_exprs).union(repartitioned.agg(*agg_exprs))
