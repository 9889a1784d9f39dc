"""Synthetic test tables for a small bank, covering the data quality issues that the jobs must handle."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from creditloom.sources.bank_files import FILE_SCHEMAS
from creditloom.sources.tables import SCHEMAS

ALL_SCHEMAS = {**SCHEMAS, **FILE_SCHEMAS}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "decimal(14,2)": pa.decimal128(14, 2),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'say "hi"',
    "a;b,c",
    "back\\slash\\",
    "žluťá 𝔃",
    "a\nb",
    "NaN",
    "x" * 5000,
]
EDGE_CASE_DATES = [None, 0, -5, 980230, 999999, 1_000_101, 10229]
HOT_ACCOUNT = 1
# Feature columns for loans built from synthetic points.
AXES = ["x", "y", "z"]


def make_transaction(
    trans_id,
    account_id,
    trans_date,
    trans_type="credit",
    amount=100,
    balance=100,
    operation=None,
    k_symbol=None,
):
    """Build a single ledger row."""
    decimals = (
        None if value is None else Decimal(str(value)).quantize(Decimal("0.01"))
        for value in (amount, balance)
    )
    return (
        trans_id,
        account_id,
        trans_date,
        trans_type,
        operation,
        *decimals,
        k_symbol,
        None,
        None,
    )


def write_table(path: Path, name: str, rows: Iterable[Sequence]) -> None:
    fields = [
        (column, ARROW_TYPES[dtype])
        for column, dtype in re.findall(r"(\w+) (\w+(?:\(.*?\))?)", ALL_SCHEMAS[name])
    ]
    schema = pa.schema(fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_bank(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write every bank table as Parquet, using an empty table for any that is not provided."""
    for name in ALL_SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def write_edge_case_bank(output_dir: Path) -> str:
    return write_bank(output_dir, **generate_edge_case_tables())


def generate_edge_case_tables(accounts: int = 260) -> dict[str, list]:
    rng = random.Random(7)
    wealth = {
        account: rng.lognormvariate(9.5, 0.8) for account in range(-2, accounts + 60)
    }
    ledger = _generate_ledger(rng, range(-2, accounts), wealth, first_id=-70)
    loans = _generate_loans(
        rng,
        [*range(accounts * 2 // 3), *[HOT_ACCOUNT] * 5, 7, 7, 9_000],
        wealth,
        first_id=accounts // 2,
    )
    applications = _generate_loans(
        rng, [*range(accounts, accounts + 40), accounts, 9_001], wealth, first_id=5_000
    )
    disp_types = ["OWNER"] * 5 + ["DISPONENT"] * 2 + ["disponent", "DISPONENT ", None]
    disp = [
        (n, rng.randrange(200), rng.randrange(accounts + 40), rng.choice(disp_types))
        for n in range(2 * accounts)
    ]
    probabilities = [
        0.0,
        -0.0,
        0.5,
        1.0,
        -1.0,
        99.0,
        None,
        float("nan"),
        *(n / 20 for n in range(20)),
    ]
    scores = [
        (rng.choice(loans)[0], rng.choice(["a", "A", "b "]), rng.choice(probabilities))
        for _ in range(900)
    ]
    paid_only_scores = [(loan[0], "paid only", 0.4) for loan in loans if loan[-1] == 1]
    return {
        "trans_dev": ledger,
        "trans_comp": _generate_ledger(
            rng, range(accounts, accounts + 40), wealth, first_id=10**15
        ),
        "trans_lines": _generate_ledger_lines(rng, ledger),
        "loan_dev": loans,
        "loan_comp": [(*loan[:-1], None) for loan in applications],
        "disp": disp,
        "card_dev": [
            (
                n,
                rng.randrange(3 * accounts),
                rng.choice(["gold", "Gold", "", None]),
                None,
            )
            for n in range(90)
        ],
        "loan_scenarios": [
            (
                n,
                rng.choice([HOT_ACCOUNT, -2, 7, 200, 9_000]),
                rng.choice([None, 5_000, 10**9]),
                24,
                None,
            )
            for n in range(12)
        ],
        "outside_scores": [*scores, *[scores[0]] * 450, *paid_only_scores],
        "district": [
            (
                n,
                rng.choice(EDGE_CASE_TEXTS),
                "west ",
                *[n] * 6,
                rng.choice([0.0, 1.5, float("nan"), None]),
                None,
            )
            + (
                rng.choice(["?", "1.50", "1.5", "NaN", None]),
                2.0,
                n,
                rng.choice(["?", "12", "n/a", ""]),
                n,
            )
            for n in range(30)
        ],
    }


def _to_yymmdd(day: date) -> int:
    return int(day.strftime("%y%m%d"))


def _generate_ledger(
    rng: random.Random, accounts: range, wealth: dict[int, float], first_id: int
) -> list[tuple]:
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.04 else value

    rows = []
    for account in accounts:
        start_date = date(1999, 1, 1) + timedelta(rng.randrange(300))
        span_days = rng.choice([20, 100, 200, 700])
        for _ in range(
            1_500 if account == HOT_ACCOUNT else rng.choice([1, 2, 12, 25, 25, 40, 90])
        ):
            trans_type = rng.choice(
                ["credit", "credit", "withdrawal", "withdrawal in cash"]
            )
            rows.append(
                make_transaction(
                    first_id + len(rows),
                    maybe_corrupt(account, None),
                    maybe_corrupt(
                        _to_yymmdd(start_date + timedelta(rng.randrange(span_days))),
                        *EDGE_CASE_DATES,
                    ),
                    maybe_corrupt(
                        trans_type, None, "CREDIT", "withdrawal ", "", "𝔃", "ﬁ"
                    ),
                    maybe_corrupt(
                        round(rng.expovariate(1 / 900), rng.choice([-2, 2])),
                        None,
                        0,
                        -35.5,
                    ),
                    maybe_corrupt(wealth[account] * rng.gauss(1, 0.35), None, -1_000),
                    rng.choice(
                        [
                            "credit in cash",
                            "collection from another bank",
                            "card payment",
                            "",
                            None,
                        ]
                    ),
                    maybe_corrupt("rent", *EDGE_CASE_TEXTS),
                )
            )
    # Add a few ordinary duplicates, plus one heavily duplicated transaction to create skew.
    hot_transaction = make_transaction(first_id + len(rows), accounts[3], 991231)
    rows += [*rng.sample(rows, 60), *[hot_transaction] * (len(rows) // 2)]
    rng.shuffle(rows)
    return rows


def _generate_loans(
    rng: random.Random, accounts: list[int], wealth: dict[int, float], first_id: int
) -> list[tuple]:
    def maybe_corrupt(value, *edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.03 else value

    rows = []
    for loan_id, account in zip(
        rng.sample(range(first_id, first_id + 2 * len(accounts)), len(accounts)),
        accounts,
    ):
        duration = rng.choice([12, 24, 36, 48, 60])
        payments = rng.randrange(300, 9_000)
        status = 1 if wealth.get(account, 0) * rng.uniform(0.4, 1.6) > 7_000 else -1
        granted_date = maybe_corrupt(
            _to_yymmdd(date(1999, 3, 1) + timedelta(rng.randrange(600))),
            *EDGE_CASE_DATES,
        )
        terms = (
            maybe_corrupt(duration * payments, None, 7),
            maybe_corrupt(duration, None),
            maybe_corrupt(payments, None),
        )
        rows.append(
            (loan_id, account, granted_date, *terms, maybe_corrupt(status, None, 0, 5))
        )
    return rows


def _generate_ledger_lines(rng: random.Random, ledger: list[tuple]) -> list[tuple]:
    """Generate raw ledger file lines, including deliberately malformed ones."""
    malformed_lines = [
        "",
        "\r",
        "1;2;3",
        ";4;10101;credit;;1;1;;;",
        "9;4;2001-01-01;credit;;1;1;;;",
        "9;4;10101;credit;;1,5;1;;;",
        "9;4;10101;credit;;1;1;;;;",
        "9;٤;10101;credit;;1;1;;;",
        "9;4;10101;credit;;1;1;;;5\n",
        "9;4;1;;;1.;1;;;\r\r",
    ]
    lines = [
        "trans_id;account_id;date\r",
        *malformed_lines,
        '999999999999999999;;0;"; ;-999999999999.99;0.5;a\nb;\\;007',
    ]
    for _ in range(400):
        trans_id = (
            abs(rng.choice(ledger)[0])
            if rng.random() < 0.3
            else 50_000 + rng.randrange(200)
        )
        account = rng.choice([HOT_ACCOUNT, rng.randrange(400), ""])
        lines.append(
            f"{trans_id};{account};{10100 + rng.randrange(33)};withdrawal;;{rng.randrange(900)}.5;-12;;;\r"
        )
    return [
        (line_id, f"office_{rng.randrange(5)}.csv", line_id, line)
        for line_id, line in enumerate(lines, start=1)
    ]
