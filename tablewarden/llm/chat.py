"""Chat template formatting for fine-tuning, with a loss mask over assistant responses.

Each turn is ``<|im_start|>role<|im_sep|>text<|im_end|>`` followed by a newline. To prevent turn injection, control
strings in a role or text are escaped with a backslash after their first character. If backslashes are already there,
one more is added, which makes the escaping reversible and leaves all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.llm.documents import sql_let, read_table
from tablewarden.llm.reply_trees import select_best_branches, turns_to_messages

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

# This template's markers, plus those of other common templates that a tokenizer may treat as special tokens.
CONTROL_STRINGS = (
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

TRAINED_ROLE = "assistant"


def formatted_conversations(spark: SparkSession, source: str) -> DataFrame:
    """Format the turns in the flat ``conversations`` table for fine-tuning."""
    return format_reply_trees(
        turns_to_messages(read_table(spark, source, "conversations"))
    )


def format_reply_trees(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """Return one row per selected branch of ``messages``, with its ``formatted`` text and ``loss_spans``.

    A loss span is the ``start`` and ``length`` in UTF-8 bytes of one assistant response, even if it is empty. See
    ``select_best_branches`` for branch selection and the handling of nulls, ties and duplicate rows.
    """
    turns = select_best_branches(messages, per_tree).selectExpr(
        "*",
        f"concat('{START}', {escape_control_strings('role')}, '{SEPARATOR}') AS header",
        f"{escape_control_strings('text')} AS body",
    )
    turns = turns.selectExpr("*", rf"concat(header, body, '{END}\n') AS block")
    window_sql = "PARTITION BY conv_id, leaf_id ORDER BY turn ROWS UNBOUNDED PRECEDING"
    offset_sql = f"sum(octet_length(block)) OVER ({window_sql}) - octet_length(block) + octet_length(header)"
    turns_with_spans = turns.selectExpr("*", f"{offset_sql} AS start").selectExpr(
        "*",
        f"IF(role = '{TRAINED_ROLE}', struct(start, bigint(octet_length(body)) AS length), NULL) AS span",
    )
    return turns_with_spans.groupBy("conv_id", "leaf_id", "branch_rank").agg(
        F.expr("max(branch_score) AS branch_score"),
        F.expr(
            "concat_ws('', sort_array(collect_list(struct(turn, block))).block) AS formatted"
        ),
        F.expr("sort_array(collect_list(span)) AS loss_spans"),
    )


def parse_formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Add unescaped ``turns`` and ``loss_text`` columns, parsed using only ``formatted`` and ``loss_spans``."""
    turn_sql = sql_let(
        f"struct({unescape_control_strings(f'substring(halves[0], {len(START) + 1})')} AS role, {unescape_control_strings('halves[1]')} AS text)",
        halves=f"split(block, r'{re.escape(SEPARATOR)}')",
    )
    blocks_sql = rf"array_remove(split(formatted, r'{re.escape(END)}\n'), '')"
    span_text_sql = unescape_control_strings(
        "string(substring(bytes, int(span.start + 1), int(span.length)))"
    )
    loss_text_sql = sql_let(
        f"concat_ws('', transform(loss_spans, span -> {span_text_sql}))",
        bytes="binary(formatted)",
    )
    turns_sql = f"transform({blocks_sql}, block -> {turn_sql})"
    return conversations.withColumns(
        {"turns": F.expr(turns_sql), "loss_text": F.expr(loss_text_sql)}
    )


def compute_conversation_digests(conversations: DataFrame) -> DataFrame:
    """Parse formatted conversations and compute sizes and SHA-256 digests for validation against the source."""
    transcript_sql = r"concat_ws('', transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')))"
    return parse_formatted_conversations(conversations).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_sql}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def escape_control_strings(text: str) -> str:
    return rf"regexp_replace({text}, r'{_control_prefix_pattern('')}', r'$1\\')"


def unescape_control_strings(text: str) -> str:
    return rf"regexp_replace({text}, r'{_control_prefix_pattern(r'\\')}', r'$1')"


def _control_prefix_pattern(escape: str) -> str:
    """Build a regex for a control string's first character plus ``escape``, followed by any number of backslashes."""
    first_chars = "".join(
        sorted({re.escape(control[0]) for control in CONTROL_STRINGS})
    )
    suffixes = (
        rf"(?<={re.escape(control[0])}{escape})\\*+{re.escape(control[1:])}"
        for control in CONTROL_STRINGS
    )
    return f"([{first_chars}]){escape}(?={'|'.join(suffixes)})"
