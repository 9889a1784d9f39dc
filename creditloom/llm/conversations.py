"""Repair conversation structure with minimum-cost edits, found by weighted CYK parsing.

Conversations are split into sections with a bounded number of turns, and each turn is encoded as one symbol.
Most fit in one section and need one shuffle. For longer ones, sections are parsed independently, their chart
cells are merged bottom-up, and the best derivation is propagated top-down, so no task holds a whole conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from string import ascii_lowercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    sha2,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.llm.documents import WORD, text_or_empty
from creditloom.llm.repair_grammar import (
    ASKED,
    END,
    INITIALS,
    OTHER,
    START,
    UNUSABLE,
    Cell,
    EditCosts,
    ChartParser,
    combine_cells,
)
from creditloom.operators.joins import join_lookup
from creditloom.operators.ordering import row_numbers, running_sums
from creditloom.runtime import checkpoint, materialize

TURNS_PER_SECTION = 512
DEFECT_COLUMNS = ["blank", "duplicate", "truncated"]
COUNT_COLUMNS = ["gaps", *DEFECT_COLUMNS, "illegal", "cost"]

_CELL_SCHEMA = "array<struct<source: int, target: int, cost: bigint, audit: string>>"
_CELL_ARROW_TYPE = pa.list_(
    pa.struct(
        {"source": "int32", "target": "int32", "cost": "int64", "audit": "string"}
    )
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    section_turns: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Edit each conversation into an optional system turn followed by user/assistant pairs.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each turn is flagged with the first defect that
    applies: blank, duplicate (same role and text as an earlier turn) or truncated (not ending in ``.``, ``!`` or
    ``?``). The edits are keep (K), relabel as user or assistant (R), delete (D) and insert an empty turn (I).
    Blank and duplicate turns are always deleted. The minimum-cost edit script is chosen, with ties broken
    lexicographically.

    The result has one row per ``conv_id`` and zero-based ``section`` of at most ``section_turns`` turns:

    - ``whole``: true if this is the conversation's only section
    - ``gaps``: the count of skipped turn numbers; ``blank``, ``duplicate`` and ``truncated``: the defect counts;
      ``illegal``: the count of invalid role transitions
    - ``cost`` and ``audit``: the edit cost and the edit script, with one letter per edit
    - ``repaired``: an array of (``turn``, ``role``, ``text``) structs, where inserted turns have a null ``turn``

    Turns are ordered by number (nulls first), role and text. Roles are classified by their first character.
    Null roles and texts are treated as empty, and texts are read in full. Repeated rows count as duplicates.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input returns no rows.
    """
    if section_turns < 2:
        raise ValueError("A section must have room for two turns.")
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    rows = turns.select(
        struct("conv_id").alias("id"),
        col("turn").cast("bigint"),
        role,
        text_or_empty().alias("text"),
    )
    long_convs = checkpoint(
        rows.groupBy("id")
        .agg(count("*").alias("n_turns"))
        .where(f"n_turns > {section_turns}")
    )
    n_long, max_turns = long_convs.selectExpr("count(*)", "max(n_turns)").first()
    if not n_long:
        return _repair_short_conversations(rows, costs)
    short_df, long_df = (
        join_lookup(rows, long_convs, "id", how, lookup_rows=n_long)
        for how in ("left_anti", "inner")
    )
    return _repair_short_conversations(short_df, costs).unionByName(
        _repair_long_conversations(
            materialize(long_df), costs, section_turns, max_turns
        )
    )


def build_repair_report(sections: DataFrame) -> DataFrame:
    """Return each conversation's counts, ``cost``, ``audit`` and the SHA-256 of its repaired ``role:text`` lines.

    Hashing is sequential, so the sections of a long conversation are streamed through one task, a batch at a time.
    """
    lines = expr("transform(repaired, said -> concat(said.role, ':', said.text))")
    digest = sha2(concat_ws("\n", lines), 256).alias("repaired_sha256")
    short_report = sections.where("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", digest
    )
    long_sections = sections.where("NOT whole").select(
        "conv_id", "section", *COUNT_COLUMNS, "audit", lines.alias("lines")
    )
    schema = to_arrow_schema(short_report.schema.toNullable())

    def merge_sections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv_id, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id"),
        ):
            yield pa.RecordBatch.from_pylist(
                [{"conv_id": conv_id, **_merge_section_reports(group)}], schema
            )

    sorted_sections = long_sections.repartition("conv_id").sortWithinPartitions(
        "conv_id", "section"
    )
    return short_report.unionByName(
        sorted_sections.mapInArrow(merge_sections, short_report.schema.toNullable())
    )


def extract_repaired_turns(sections: DataFrame) -> DataFrame:
    """Explode repaired conversations into training rows: ``conv_id``, ``turn``, ``role``, ``text``, ``given_turn``.

    Turns are renumbered from 0. ``given_turn`` is the original turn number, or null for an inserted turn.
    Conversations with no remaining turns produce no rows. ``sections`` is read three times, so materialize it first.
    """
    short_sections = sections.where("whole").selectExpr(
        "conv_id", "repaired", "0L AS start"
    )
    long_sections = sections.where("NOT whole").withColumn("id", struct("conv_id"))
    sizes = checkpoint(
        long_sections.selectExpr("id", "conv_id", "section", "size(repaired) AS n")
    )
    offsets = running_sums(sizes, ["conv_id"], ["section"], ["n"]).selectExpr(
        "id", "section", "running_n - n AS start"
    )
    return (
        short_sections.unionByName(
            long_sections.join(offsets, ["id", "section"]).select(
                short_sections.columns
            )
        )
        .selectExpr("conv_id", "start", "posexplode(repaired) AS (place, said)")
        .selectExpr(
            "conv_id",
            "start + place AS turn",
            "said.role",
            "said.text",
            "said.turn AS given_turn",
        )
    )


def _repair_short_conversations(rows: DataFrame, costs: EditCosts) -> DataFrame:
    sections = _aggregate_sections(
        rows.selectExpr("*", "false AS seen"), ["id"]
    ).selectExpr(
        "*",
        "0L AS section",
        "true AS whole",
        "cast(NULL AS struct<turn: bigint, role: string>) AS before",
    )
    parsed = sections.withColumn(
        "cell", _parse_symbols(concat("symbols", lit(END)), costs)
    )
    return _apply_edits(parsed.withColumn("derivation", _complete_derivation()))


def _repair_long_conversations(
    rows: DataFrame, costs: EditCosts, section_turns: int, max_turns: int
) -> DataFrame:
    numbered = row_numbers(
        rows.selectExpr("*", "id.conv_id"),
        ["conv_id"],
        ["turn", "role", "text"],
        "place",
    )
    sectioned = numbered.selectExpr(
        *rows.columns,
        f"(place - 1) DIV {section_turns} AS section",
        "struct(id, unhex(sha2(concat(length(role), ':', role, text), 256)) AS digest) AS utterance",
    )
    sectioned = materialize(sectioned)
    first_seen = sectioned.groupBy("utterance").agg(
        F.min("section").alias("first_section")
    )
    with_first_seen = join_lookup(sectioned, first_seen, "utterance", salt="section")
    aggregated = _aggregate_sections(
        with_first_seen.selectExpr("*", "section > first_section AS seen"),
        ["id", "n_turns", "section"],
    )
    end_marker = expr(f"IF((section + 1) * {section_turns} >= n_turns, '{END}', '')")
    sections = materialize(
        aggregated.withColumn(
            "cell", _parse_symbols(concat("symbols", end_marker), costs)
        )
    )

    last_turn = "struct(element_at(turns, -1).turn AS turn, element_at(turns, -1).role AS role) AS before"
    previous_turns = sections.selectExpr("id", "section + 1 AS section", last_turn)
    derivations = _select_best_derivations(
        sections, section_turns, -(-max_turns // section_turns)
    )
    joined = sections.join(derivations, ["id", "section"]).join(
        previous_turns, ["id", "section"], "left"
    )
    return _apply_edits(joined.withColumn("whole", lit(False)))


def _aggregate_sections(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Collect each section's sorted ``turns`` and derive their ``faults`` and ``symbols``.

    The ``seen`` input column flags turns whose role and text already occurred in an earlier section.
    """
    last_character = r"right(trim(TRAILING ' \t\n\u000B\u000C\r' FROM said.text), 1)"
    defect = f"""CASE WHEN NOT said.text RLIKE r'{WORD}' THEN 'blank'
        WHEN said.seen OR array_position(utterances, utterances[place]) <= place THEN 'duplicate'
        WHEN {last_character} NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_initial = (
        f"IF(left(said.role, 1) IN {tuple(INITIALS)}, left(said.role, 1), '{OTHER}')"
    )
    symbol = f"IF(fault IS NULL, {role_initial}, IF(fault = 'truncated', upper({role_initial}), '{UNUSABLE}'))"
    return (
        rows.groupBy(keys)
        .agg(expr("sort_array(collect_list(struct(turn, role, text, seen))) AS turns"))
        .selectExpr("*", "arrays_zip(turns.text, turns.role) AS utterances")
        .selectExpr(
            *keys, "turns", f"transform(turns, (said, place) -> {defect}) AS faults"
        )
        .selectExpr(
            "*",
            f"concat_ws('', zip_with(turns, faults, (said, fault) -> {symbol})) AS symbols",
        )
    )


def _parse_symbols(symbols: Column, costs: EditCosts) -> Column:
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            parser, encoded = ChartParser(costs), batch.dictionary_encode()
            cells = [
                _sorted_cell_entries(parser.parse(symbols))
                for symbols in encoded.dictionary.to_pylist()
            ]
            yield pa.array(cells, _CELL_ARROW_TYPE).take(encoded.indices)

    return arrow_udf(parse, _CELL_SCHEMA)(symbols)


def _sorted_cell_entries(cell: Cell) -> list[tuple]:
    """Return a chart cell's entries sorted by audit string."""
    return sorted(
        ((*nonterminal, *derivation) for nonterminal, derivation in cell.items()),
        key=itemgetter(3),
    )


def _complete_derivation() -> Column:
    """Select the single entry of a conversation's root cell that spans from the start state to the end."""
    return expr(f"filter(cell, entry -> entry.source = {START})[0]")


def _select_best_derivations(
    cells: DataFrame, fan_in: int, max_cells: int
) -> DataFrame:
    """Select, for each cell, the entry used by its conversation's best ``derivation``.

    A parent's audit encodes each child's audit as one letter: its rank in the child's cell. This preserves sort order.
    """
    if max_cells == 1:
        return cells.select("id", "section", _complete_derivation().alias("derivation"))

    def encode_ranks(child: list[dict]) -> Cell:
        return {
            (e["source"], e["target"]): (e["cost"], letter)
            for e, letter in zip(child, ascii_lowercase)
        }

    def merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    _sorted_cell_entries(
                        combine_cells([*map(encode_ranks, siblings.as_py())])
                    )
                    for siblings in batch
                ],
                _CELL_ARROW_TYPE,
            )

    by_parent = cells.groupBy("id", expr(f"section DIV {fan_in} AS section"))
    children = by_parent.agg(
        expr("sort_array(collect_list(struct(section, cell))).cell AS children")
    )
    parents = materialize(
        children.select(
            "id", "section", arrow_udf(merge, _CELL_SCHEMA)("children").alias("cell")
        )
    )
    chosen_ranks = (
        _select_best_derivations(parents, fan_in, -(-max_cells // fan_in))
        .selectExpr(
            "id",
            "section",
            "posexplode(split(derivation.audit, '')) AS (child, letter)",
        )
        .selectExpr(
            "id",
            f"section * {fan_in} + child AS section",
            "ascii(letter) - ascii('a') AS chosen",
        )
    )
    return cells.join(chosen_ranks, ["id", "section"]).selectExpr(
        "id", "section", "cell[chosen] AS derivation"
    )


def _apply_edits(sections: DataFrame) -> DataFrame:
    """Count each section's defects and apply its ``derivation``. ``before`` is the previous section's last turn."""
    src_turn = "turns[length(replace(left(audit, place), 'I'))]"
    # Roles alternate, so they can be inferred from the section's final state.
    n_later_turns = "length(replace(substr(audit, place + 2), 'D'))"
    role = f"IF(({n_later_turns} % 2 = 0) = (derivation.target = {ASKED}), 'user', 'assistant')"
    edited_turn = f"""CASE edit WHEN 'I' THEN struct(bigint(NULL) AS turn, {role} AS role, '' AS text)
        WHEN 'K' THEN struct({src_turn}.turn AS turn, {src_turn}.role AS role, {src_turn}.text AS text)
        WHEN 'R' THEN struct({src_turn}.turn AS turn, {role} AS role, {src_turn}.text AS text) END"""

    def lag_sql(field: str) -> str:
        return f"IF(place = 0, before.{field}, turns[place - 1].{field})"

    gap_sizes = f"transform(turns, (said, place) -> greatest(try_subtract(said.turn, {lag_sql('turn')}) - 1, 0))"
    is_illegal = f"concat(left({lag_sql('role')}, 1), left(said.role, 1)) NOT IN ('su', 'ua', 'au')"
    return sections.selectExpr("*", "derivation.audit").selectExpr(
        *("id.conv_id", "section", "whole"),
        f"aggregate({gap_sizes}, 0L, (total, gap) -> try_add(total, gap)) AS gaps",
        *(
            f"bigint(size(filter(faults, fault -> fault = '{defect}'))) AS {defect}"
            for defect in DEFECT_COLUMNS
        ),
        f"bigint(size(filter(turns, (said, place) -> {is_illegal}))) AS illegal",
        *("derivation.cost", "audit"),
        f"array_compact(transform(split(audit, ''), (edit, place) -> {edited_turn})) AS repaired",
    )


def _merge_section_reports(sections: Iterator[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        "",
    )
    for section in sections:
        counts = {name: total + (section[name] or 0) for name, total in counts.items()}
        audits.append(section["audit"])
        for line in section["lines"]:
            digest.update(f"{separator}{line}".encode())
            separator = "\n"
    return {**counts, "audit": "".join(audits), "repaired_sha256": digest.hexdigest()}
