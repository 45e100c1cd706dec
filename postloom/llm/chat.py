"""Format conversations as training text with a loss mask, using only native Spark expressions.

Consecutive turns with the same role are merged into one block, with a marker for each turn::

    <turn>user<text>Hello<text>Anyone there?</turn>
    <turn>assistant<text>Yes</turn>

Control tags in a role or text are escaped by inserting a backslash after the ``<``, even if there
are backslashes there already. Nothing else is changed, so removing one backslash unescapes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
TURNS_PER_PART = 256

_CONTROL_TAG_LOOKAHEAD = r"(?=\\*(?:/?turn|text)>)"


def format_conversations(
    turns: DataFrame,
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, text`` as ``conv_id, part, text, loss_spans``.

    Each conversation produces one row per :func:`part_number`, so a very long one cannot overload a
    single task. Concatenating the parts in order gives the full text. ``loss_spans`` holds the
    zero-based ``start`` and the ``length``, in code points, of each message from ``trained_roles``.

    A null role or text is treated as empty, and null IDs are grouped into one conversation. Null
    turn numbers sort last. Rows with the same turn number, including duplicates, are all kept and
    ordered by role and text. Empty input produces empty output.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    turn = F.struct(F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    parts = turns.select(
        "conv_id", part_number(turns_per_part).alias("part"), turn.alias("turn")
    )
    blocks = _merge_consecutive_turns(F.sort_array(F.collect_list("turn")))
    segments = F.flatten(
        F.transform(blocks, lambda block: _block_segments(block, trained_roles))
    )
    return (
        parts.groupBy("conv_id", "part")
        .agg(segments.alias("pieces"))
        .select(
            "conv_id",
            "part",
            F.array_join("pieces.text", "").alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def part_number(turns_per_part: int = TURNS_PER_PART) -> Column:
    """Return the conversation part number for a row's ``turn``."""
    return F.coalesce(F.floor(F.col("turn") / turns_per_part), F.lit((1 << 63) - 1))


def parse_turns(text: Column | str) -> Column:
    """Parse formatted text into an array of structs with the original ``role`` and ``text``."""

    def parse_block(fields: Column) -> Column:
        role = _unescape_control_tags(F.substr(fields[0], F.lit(len(OPEN) + 1))).alias(
            "role"
        )
        texts = F.slice(fields, 2, F.size(fields))
        return F.transform(
            texts,
            lambda message: F.struct(
                role, _unescape_control_tags(message).alias("text")
            ),
        )

    blocks = F.array_remove(F.split(text, CLOSE), "")
    return F.flatten(
        F.transform(
            F.transform(blocks, lambda block: F.split(block, TEXT)), parse_block
        )
    )


def masked_texts(text: Column | str, spans: Column | str) -> Column:
    """Extract the original messages covered by a formatted text's loss spans."""
    return F.transform(
        spans,
        lambda span: _unescape_control_tags(
            F.substr(text, span["start"] + 1, span["length"])
        ),
    )


def _escape_control_tags(text: Column) -> Column:
    return F.regexp_replace(text, f"<{_CONTROL_TAG_LOOKAHEAD}", r"<\\")


def _unescape_control_tags(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\{_CONTROL_TAG_LOOKAHEAD}", "<")


def _merge_consecutive_turns(turns: Column) -> Column:
    """Group sorted turns into blocks of consecutive ``texts`` with the same ``role``."""

    def append_turn(blocks: Column, turn: Column) -> Column:
        def make_block(texts: Column) -> Column:
            return F.struct(turn["role"].alias("role"), texts.alias("texts"))

        last_block = F.try_element_at(blocks, F.lit(-1))
        merged_block = make_block(F.array_append(last_block["texts"], turn["text"]))
        with_merged_block = F.array_append(
            F.slice(blocks, 1, F.size(blocks) - 1), merged_block
        )
        with_new_block = F.array_append(blocks, make_block(F.array(turn["text"])))
        return F.when(last_block["role"] == turn["role"], with_merged_block).otherwise(
            with_new_block
        )

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role:string,texts:array<string>>>"),
        append_turn,
    )


def _block_segments(block: Column, trained_roles: Sequence[str]) -> Column:
    """Return a block's marker and text segments in order, each with a ``trained`` flag."""

    def make_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    is_trained = block["role"].isin(*trained_roles)
    messages = F.transform(
        block["texts"],
        lambda text: F.array(
            make_segment(F.lit(TEXT)),
            make_segment(_escape_control_tags(text), is_trained),
        ),
    )
    header = make_segment(F.concat(F.lit(OPEN), _escape_control_tags(block["role"])))
    return F.concat(
        F.array(header), F.flatten(messages), F.array(make_segment(F.lit(CLOSE)))
    )


def _compute_loss_spans(segments: Column) -> Column:
    def make_state(position: Column, spans: Column) -> Column:
        return F.struct(position.alias("position"), spans.alias("spans"))

    def update_state(acc: Column, segment: Column) -> Column:
        start = acc["position"]
        length = F.length(segment["text"])
        span = F.struct(start.alias("start"), length.alias("length"))
        new_spans = F.array_append(acc["spans"], span)
        return make_state(
            start + length,
            F.when(segment["trained"], new_spans).otherwise(acc["spans"]),
        )

    initial_state = make_state(
        F.lit(0), F.array().cast("array<struct<start:int,length:int>>")
    )
    return F.aggregate(segments, initial_state, update_state)["spans"]
