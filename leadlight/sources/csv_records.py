"""Split large CSV files into records in parallel, allowing line breaks in quoted fields.

A task that starts mid-file cannot know whether it is inside a quoted field, so it tracks both
possible states through its block. Chaining the blocks' end states then resolves the actual start
state of each block, and only multiline records are shuffled for reassembly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    max_by,
    rtrim,
    sort_array,
    struct,
    when,
)

from leadlight.sources.literals import create_literal_df
from leadlight.sources.scratch import store

# Matches a line whose last field has an unclosed opening quote. A quote in the middle of a field is literal text.
_UNCLOSED_QUOTE_PATTERN = (
    r'\A(?:(?:"[^"]*+(?:""[^"]*+)*+"|(?!"))[^,]*+,)*+"[^"]*+(?:""[^"]*+)*+\z'
)
_QUOTE_STATE_SCHEMA = "file long, block long, line_no long, line string, start_0 long, open_0 boolean, start_1 long, open_1 boolean"


def split_records(lines_df: DataFrame) -> tuple[DataFrame, set[int]]:
    """Return ``line_no`` and ``record`` for all records after the headers, and the offsets of skipped files.

    ``lines_df`` is a text scan split on line feeds, with the columns ``file`` and ``block`` (their offsets
    within the whole table) and ``line``. A file is skipped if it ends inside a quoted field or its lines
    are not terminated by line feeds. Such a file must be parsed sequentially from the start.
    """
    states_df = store(_track_quote_states(lines_df))
    non_blank_line = when(
        col("line").rlike(r"\S"),
        struct("line_no", col("line").rlike(r"\r[^\r]").alias("runs_on")),
    )
    end_states = [
        max_by(name, "line_no").alias(name)
        for name in ("start_0", "open_0", "start_1", "open_1")
    ]
    # Safe to collect: one row per block, as many as the planner already holds for the scan.
    block_summaries = sorted(
        states_df.groupBy("file", "block")
        .agg(F.min(non_blank_line).alias("first"), *end_states)
        .collect()
    )

    start_states, skipped_offsets = [], set()
    for file, blocks in itertools.groupby(
        block_summaries, key=lambda block: block.file
    ):
        file_states = _resolve_block_states(list(blocks))
        start_states += file_states
        skipped_offsets |= set() if file_states else {file}
    start_states_df = create_literal_df(
        lines_df.sparkSession,
        start_states,
        "block long, inside boolean, carried long, header long",
    )
    resolved_df = states_df.join(broadcast(start_states_df), "block").selectExpr(
        "line_no",
        "line",
        "header",
        "IF(inside, coalesce(nullif(start_1, -1), carried), start_0) AS start",
        "IF(inside, open_1, open_0) AS open",
    )
    body_df = resolved_df.filter("start > header")
    is_single_line = expr("start = line_no AND NOT open")
    sorted_lines = sort_array(collect_list(struct("line_no", "line")))["line"]
    multiline_df = (
        body_df.filter(~is_single_line)
        .groupBy("start")
        .agg(array_join(sorted_lines, "\n"))
    )
    records_df = (
        body_df.filter(is_single_line & col("line").rlike(r"[^\x00-\x20]"))
        .select("line_no", "line")
        .union(multiline_df)
    )
    return (
        records_df.select("line_no", rtrim("line", lit("\r")).alias("record")),
        skipped_offsets,
    )


def _track_quote_states(lines_df: DataFrame) -> DataFrame:
    """Compute each line's record start and quote state, assuming its block starts outside (0) or inside (1) quotes.

    The start is -1 for a record that begins before the block.
    """

    def track_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = None
        for batch in batches:
            blocks = batch["block"].to_numpy()
            boundaries = np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))
            for chunk in (
                batch[begin:end] for begin, end in itertools.pairwise(boundaries)
            ):
                if chunk["block"][0].as_py() != block:
                    block = next_line_no = chunk["block"][0].as_py()
                    prev_states = [(-1, False), (-1, True)]
                opens, stays_open = (
                    chunk[name].to_numpy(zero_copy_only=False)
                    for name in ("opens", "stays_open")
                )
                # Each line either resets the quote state to a fixed value, toggles it or leaves it unchanged.
                toggle_counts = np.cumsum(np.append(False, opens))
                last_reset = np.maximum.accumulate(
                    np.where(opens == stays_open, np.arange(len(chunk)), -1)
                )
                line_no, columns = next_line_no + np.arange(len(chunk)), []
                for start, in_quotes in prev_states:
                    is_open = (
                        toggle_counts[1:]
                        - np.where(
                            last_reset < 0, int(in_quotes), toggle_counts[last_reset]
                        )
                    ) % 2 == 1
                    is_continuation = np.append(in_quotes, is_open[:-1])
                    columns += [
                        np.maximum.accumulate(
                            np.where(is_continuation, start, line_no)
                        ),
                        is_open,
                    ]
                prev_states = [
                    (start[-1], is_open[-1])
                    for start, is_open in itertools.batched(columns, 2)
                ]
                next_line_no += len(chunk)
                names = [field.split()[0] for field in _QUOTE_STATE_SCHEMA.split(",")]
                yield pa.record_batch(
                    [chunk["file"], chunk["block"], line_no, chunk["line"], *columns],
                    names,
                )

    line = col("line")
    opens = line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    stays_open = ~line.contains('"') | concat(lit('"'), line).rlike(
        _UNCLOSED_QUOTE_PATTERN
    )
    return lines_df.withColumns({"opens": opens, "stays_open": stays_open}).mapInArrow(
        track_states, _QUOTE_STATE_SCHEMA
    )


def _resolve_block_states(blocks: Sequence[Row]) -> list[tuple[int, bool, int, int]]:
    """Return ``(block, starts inside quotes, open record's start, header line number)`` for each block of a file."""
    header = next((block.first for block in blocks if block.first), None)
    if header is None or header.runs_on:
        return []
    start_states = []
    in_quotes = False
    record_start = -1
    for block in blocks:
        start_states.append((block.block, in_quotes, record_start, header.line_no))
        start, in_quotes = (
            (block.start_1, block.open_1)
            if in_quotes
            else (block.start_0, block.open_0)
        )
        record_start = max(record_start, start)
    return [] if in_quotes else start_states
