"""Benchmark decontamination by spaced seeds (Ma, Tromp and Li, 2002), in DataFrame functions alone.

A seed is the hash of the tokens that a fixed mask picks from a stretch of text, so it survives
substitutions at the positions that the mask ignores. Corpus seeds are joined with benchmark seeds,
and the tokens around each hit are compared. Only hits are shuffled, never texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_sort,
    bool_or,
    broadcast,
    col,
    collect_set,
    count_distinct,
    expr,
    lit,
    lower,
    regexp_extract_all,
    struct,
    transform,
    xxhash64,
)

from creditloom.llm.documents import (
    with_row_key,
    row_key,
    text_or_empty,
    join_annotations,
)
from creditloom.operators.columns import union_all
from creditloom.operators.joins import join_lookup, join_summary
from creditloom.runtime import checkpoint

TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
MAX_WINDOW = 32
# Wherever one of this many tokens is substituted, some placing of the short mask among them avoids it.
SHORT_WINDOW = 7
SHORT_MASK = "11011"
# With its context, an entry of the index is as large as this many rows of an ordinary lookup.
NARROW_ROWS_PER_ENTRY = 4


@dataclass(frozen=True)
class SpacedSeedMatcher:
    """Finds runs of ``window`` tokens that equal a run in a benchmark item but for up to ``substitutions`` tokens.

    Tokens are lower-cased runs of letters and digits, compared by 64-bit hash. An item shorter than
    the window must appear whole: with at most one substitution if it has ``SHORT_WINDOW`` tokens, and
    else unchanged. Only items without any token match nothing; :meth:`unindexed` lists them. The masks
    are checked to miss no run.

    Every match is reported. But a few words may be an everyday phrase, so an item of under ``SHORT_WINDOW``
    tokens contaminates a text only if it has ``fewest_tokens`` and at most ``most_holders`` distinct texts hold it.

    The corpus is tokenised once, whatever the benchmark's size. Its seeds pass a broadcast Bloom filter
    of at most ``filter_words`` longs, and the few that remain are joined with the benchmark's.
    """

    masks: tuple[str, ...] = ("1111011", "111010011")
    window: int = 13
    substitutions: int = 2
    fewest_tokens: int = 4
    most_holders: int = 20
    filter_words: int = 4_000_000

    def __post_init__(self) -> None:
        if not max(map(len, self.masks)) <= self.window <= MAX_WINDOW:
            raise ValueError(
                f"The window must hold every mask and have at most {MAX_WINDOW} tokens."
            )
        placed = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for changed in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(changed) for seed in placed):
                raise ValueError(
                    f"The masks miss a window that has substitutions at {changed}."
                )

    def scan(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """For every row: ``doc_id``, whether it is ``contaminated``, and its ``matches``.

        ``benchmark`` has ``item_id`` and ``text``. A match has a ``start``, in tokens from 0, and a ``width``.
        ``starts`` and ``item_ids`` list the distinct starts and every item that matches, unless it has no id.
        Null and empty documents are clean, and so are all if the benchmark is empty. Repeated rows each get
        the same result, other columns are ignored, and no rows give none.
        """
        matches, members = self._matches(docs, benchmark)
        match = array_sort(collect_set(struct("start", "width"))).alias("matches")
        verdicts = matches.groupBy("row_key").agg(
            bool_or("contaminates").alias("contaminated"), match
        )
        listed = join_lookup(
            matches.select("row_key", "items").distinct(),
            members,
            "items",
            salt="hash(row_key)",
        )
        item_ids = listed.groupBy("row_key").agg(
            array_sort(collect_set("item_id")).alias("item_ids")
        )
        return join_annotations(
            docs.select("doc_id", row_key()), verdicts.join(item_ids, "row_key")
        ).selectExpr(
            *("doc_id", "nvl(contaminated, false) AS contaminated"),
            "nvl(array_distinct(matches.start), array()) AS starts",
            *(f"nvl({name}, array()) AS {name}" for name in ("item_ids", "matches")),
        )

    def drop_contaminated(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """The rows that :meth:`scan` finds clean, with all their columns."""
        contaminated = (
            self._matches(docs, benchmark)[0]
            .filter("contaminates")
            .select("row_key")
            .distinct()
        )
        return join_lookup(
            with_row_key(docs), contaminated, "row_key", "left_anti"
        ).select("row.*")

    @staticmethod
    def unindexed(benchmark: DataFrame) -> DataFrame:
        """The items that cannot be looked for, because they hold no letter or digit."""
        return benchmark.filter(~text_or_empty().rlike(TOKEN_PATTERN))

    @property
    def _reach(self) -> int:
        """How many tokens before its seed a window may start."""
        return max(
            self.window - min(map(len, self.masks)), SHORT_WINDOW - len(SHORT_MASK)
        )

    def _matches(
        self, docs: DataFrame, benchmark: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Each text's matches, with a hash for the set of ``items`` that share the passage, and those sets' members."""
        items = benchmark.select("item_id", _token_hashes()).selectExpr(
            "*", f"least(size(tokens), {self.window}) AS width"
        )
        widths = self._widths_by_mask(items)
        index, members = self._index(items, widths)
        n_entries = index.count()
        seeds = self._seeds(docs.select(row_key(), _token_hashes()), list(widths))
        hits = checkpoint(
            self._filtered(seeds, index, n_entries).select(
                "row_key", "at", "seed", self._context()
            )
        )
        met = join_lookup(
            hits, index, "seed", lookup_rows=NARROW_ROWS_PER_ENTRY * n_entries
        )
        return self._judged(checkpoint(self._verified(met).distinct())), members

    def _filtered(
        self, seeds: DataFrame, index: DataFrame, n_entries: int
    ) -> DataFrame:
        """The seeds that may be in the index. Each sets four bits in one word of the filter."""
        word = f"pmod(seed, {min(8 * n_entries + 1, self.filter_words)}) AS word"
        own_bits = " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
        words = index.groupBy(expr(word)).agg(expr(f"bit_or({own_bits}) AS bits"))
        return (
            seeds.selectExpr("*", word)
            .join(broadcast(words), "word")
            .filter(f"(({own_bits}) & ~bits) = 0")
        )

    def _judged(self, matches: DataFrame) -> DataFrame:
        """Add whether each match ``contaminates`` its text."""
        short = matches.filter(f"width < {min(SHORT_WINDOW, self.window)}")
        holders = short.groupBy("items").agg(
            count_distinct("row_key.text_hash").alias("holders")
        )
        is_telling = f"width >= {self.fewest_tokens} AND holders <= {self.most_holders} AS contaminates"
        judged = join_summary(short, holders, "items").selectExpr(
            *matches.columns, is_telling
        )
        return judged.union(
            matches.filter(f"width >= {min(SHORT_WINDOW, self.window)}").selectExpr(
                "*", "true"
            )
        )

    def _widths_by_mask(self, items: DataFrame) -> dict[str, list[int]]:
        """The masks to look for, with the widths that each serves. Short items cost nothing unless there are some."""
        widths = {mask: [self.window] for mask in self.masks}
        short = (
            items.select("width")
            .filter(f"width > 0 AND width < {self.window}")
            .distinct()
        )
        for (width,) in sorted(short.collect()):
            widths.setdefault(
                SHORT_MASK if width >= SHORT_WINDOW else "1" * width, []
            ).append(width)
        return widths

    def _index(
        self, items: DataFrame, widths: dict[str, list[int]]
    ) -> tuple[DataFrame, DataFrame]:
        """Each seed with its distinct contexts, so that a shared template is one entry, and their ``items``."""

        def seeds(mask: str) -> DataFrame:
            # An item that must appear whole is found by its first tokens.
            needed = f"at + {len(mask)} <= IF(width = {self.window}, size(tokens), least(width, {SHORT_WINDOW}))"
            placed = self._seeds(
                items.filter(col("width").isin(widths[mask])), [mask]
            ).filter(needed)
            return placed.select(
                "item_id", "seed", self._context().alias("item_context"), "width"
            )

        entry = expr("xxhash64(seed, string(item_context), width)")
        placed = checkpoint(
            union_all([seeds(mask) for mask in widths])
            .distinct()
            .withColumn("entry", entry)
        )
        entries = placed.groupBy("entry", "seed", "item_context", "width")
        index = checkpoint(
            entries.agg(expr("bit_xor(xxhash64(width, item_id)) AS items"))
        )
        members = (
            join_summary(placed, index.select("entry", "items"), "entry")
            .select("items", "item_id")
            .distinct()
        )
        return index.drop("entry"), members

    def _seeds(self, rows: DataFrame, masks: list[str]) -> DataFrame:
        """A row for each mask ``at`` each token. Generated code shares the ``tokens`` among them without copying."""
        positions = f"explode(sequence(0, greatest(size(tokens) - {min(map(len, masks))}, 0))) AS at"
        picks = (
            ", ".join(f"get(tokens, at + {offset})" for offset in _mask_offsets(mask))
            for mask in masks
        )
        hashes = ", ".join(
            f"xxhash64({int(mask, 2)}L, {tokens})" for mask, tokens in zip(masks, picks)
        )
        return rows.selectExpr("*", positions).selectExpr(
            "*", f"explode(array({hashes})) AS seed"
        )

    def _context(self) -> Column:
        """The tokens of all windows around a seed, null beyond the ends of the text."""
        offsets = range(-self._reach, self.window)
        return expr(
            f"array({', '.join(f'get(tokens, at + {offset})' for offset in offsets)}) AS context"
        )

    def _verified(self, hits: DataFrame) -> DataFrame:
        """The ``start`` of each window around a hit that lies inside both texts and has enough equal tokens."""

        def bits(test: str) -> str:
            places = range(self._reach + self.window)
            return " + ".join(
                f"IF((context[{n}] = item_context[{n}]) {test}, {1 << n}L, 0L)"
                for n in places
            )

        def in_window(flags: str) -> str:
            return f"bit_count(shiftright({flags}, shift) & (shiftleft(1L, width) - 1))"

        if_short = f"IF(width >= {SHORT_WINDOW}, {min(self.substitutions, 1)}, 0)"
        allowed = f"IF(width = {self.window}, {self.substitutions}, {if_short})"
        return (
            hits.selectExpr(
                "*", f"{bits('IS NOT NULL')} AS inside", f"{bits('IS TRUE')} AS equal"
            )
            .selectExpr("*", f"explode(sequence(0, {self._reach})) AS shift")
            .filter(
                f"{in_window('inside')} = width AND {in_window('equal')} >= width - {allowed}"
            )
            .selectExpr(
                "row_key", "items", "width", f"at + shift - {self._reach} AS start"
            )
        )


def _token_hashes() -> Column:
    words = regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0)
    return transform(words, lambda word: xxhash64(word)).alias("tokens")


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]
