"""Small synthetic input tables for tests. All clients, tickers and malformed lines are fictional."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from foliomill.sources.schemas import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "x ", 'q"uo,te', "～", "\U0001f4c8"]
EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    -0.0,
    -0.4,
    -12.5,
    0.5,
    1.5,
    2.5,
    1e9,
]
EDGE_CASE_CODES = [None, 0, 4, -1]
CLIENTS = [
    "CL000000008",
    "cl000000008",
    "CL0000000080",
    *(f"C{n}" for n in range(40)),
    *EDGE_CASE_IDS,
]
TICKERS = ["XJQN.B", "XJQNxB", "xjqn.b", *(f"T{n}" for n in range(12)), *EDGE_CASE_IDS]


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def with_seq(rows) -> list[tuple]:
    """Prepend an increasing ``seq`` to each row."""
    return [(seq, *row) for seq, row in enumerate(rows, start=1)]


def make_csv_line_rows(file_name: str, *lines: str) -> list[tuple]:
    """Build the ``csv_lines`` rows for one file."""
    return [(file_name, line_no, text) for line_no, text in enumerate(lines, start=1)]


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write tuples as one Parquet file with the declared schema of the named table."""
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in SCHEMAS[table_name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(input_dir: Path, **tables) -> str:
    """Write all input tables to a directory. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(input_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(input_dir)


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate shuffled rows for all input tables, with nulls, duplicates, ties and boundary values."""
    generator = _EdgeCaseRowGenerator(seed)
    tables = {name: list(getattr(generator, name)()) for name in SCHEMAS}
    for rows in tables.values():
        generator.shuffle(rows)
    return tables


class _EdgeCaseRowGenerator(random.Random):
    def mostly(self, default, alternatives, rate=0.12):
        return self.choice(alternatives) if self.random() < rate else default

    def client(self):
        return self.mostly(
            self.mostly(self.choice(CLIENTS), CLIENTS[:1]), [None, "stranger"], 0.05
        )

    def listed_ticker(self):
        return self.mostly(self.choice(TICKERS), ["T0"], 0.3)

    def ticker(self):
        return self.mostly(self.listed_ticker(), [None, "UNLISTED"], 0.05)

    def number(self):
        return self.mostly(self.randrange(8, 1600) / 8, EDGE_CASE_NUMBERS)

    def code(self):
        return self.mostly(self.randint(1, 3), EDGE_CASE_CODES)

    def trend(self):
        return self.mostly(
            self.choice(["Up", "Down"]), [None, "Flat", "down", ""], 0.25
        )

    def label(self):
        return self.mostly(self.choice(["Positive", "Neutral", "Negative"]), [None, ""])

    def moment(self):
        start = at(
            self.choice(["2024-01-28 23:50", "2024-01-29 23:50", "2024-01-30 11:50"])
        )
        minutes = self.choice([0, 5, 9, 10, 10, 15, 40, 70, 101, self.uniform(0, 200)])
        return start + timedelta(
            minutes=minutes, microseconds=self.mostly(0, [-1, 1], 0.3)
        )

    def client_profiles(self):
        names = [
            "Zoë O'Made-Up",
            'Comma, "Quote"',
            " padded ",
            "",
            None,
            "two\nlines",
            "back\\",
        ]
        clients = [*CLIENTS[1:-1], None, *self.choices(CLIENTS[:-1], k=12)]
        rows = [(client, self.choice(names), self.code()) for client in clients]
        return with_seq([(CLIENTS[0], "First", 1), *rows, (CLIENTS[0], "Again", 3)])

    def holdings(self):
        lots = [(self.client(), self.ticker()) for _ in range(450)]
        lots += [
            (f"copy{n}", ticker) for n in range(7) for ticker in TICKERS[2 : 7 + n // 3]
        ]
        return with_seq(
            (*lot, self.number(), self.number(), self.number()) for lot in lots
        )

    def candidates(self):
        def make_row():
            prices = self.number(), self.number(), self.number()
            flag = self.mostly(
                self.choice(["Buy", "Buy", "Not"]), ["buy", "Buy ", "Sell", None]
            )
            client = self.client()
            outlook = self.trend(), *prices, self.code(), self.label()
            return None if client == "C1" else client, self.ticker(), *outlook, flag

        return with_seq(make_row() for _ in range(380))

    def forecasts(self):
        tickers = [*TICKERS[:-2], None, *self.choices(TICKERS[:-2], k=6)]
        return with_seq(
            (ticker, *(self.number() for _ in range(4)), self.trend(), self.code())
            for ticker in tickers
        )

    def sentiment(self):
        tickers = [None, *self.choices(TICKERS, k=24)]
        return with_seq((ticker, self.label(), self.code()) for ticker in tickers)

    def _daily_prices(self, tickers, days):
        rows = [("FLAT", day, 4.1) for day in days] + [
            ("ONCE", days[3], 9.0),
            ("NEVER", None, 1.0),
        ]
        for ticker in tickers:
            price = self.uniform(5, 200)
            for day in days[
                self.mostly(0, [9, 60], 0.3) : self.mostly(None, [-4, -30], 0.3)
            ]:
                price *= math.exp(self.gauss(0, 0.02))
                for _ in range(self.mostly(1, [0, 2, 3])):
                    price_date = self.mostly(day, [None], 0.01)
                    close = self.mostly(round(price, 2), EDGE_CASE_NUMBERS[:8], 0.05)
                    rows.append((ticker, price_date, close))
        return with_seq(rows)

    def prices(self):
        days = [date(2023, 9, 1) + timedelta(n) for n in range(120)]
        return self._daily_prices(
            TICKERS[:-1], [day for day in days if day.weekday() < 5]
        )

    def forecast_prices(self):
        days = [date(2023, 12, 29) + timedelta(n) for n in range(100)]
        return self._daily_prices(TICKERS[:4] + TICKERS[6:], days)

    def market_quotes(self):
        quotes = [
            (self.listed_ticker(), self.moment(), self.number(), self.number())
            for _ in range(900)
        ]
        feed_start = {"T1": at("2030-01-01"), "T2": at("2024-01-30 12:00")}
        emitted_quotes = [
            row for row in quotes if row[1] > feed_start.get(row[0], at("2020-01-01"))
        ]
        rows = [(seq * 1000 - 5000, *quote) for seq, *quote in with_seq(emitted_quotes)]
        return rows + self.choices(rows, k=80) + rows[:1] * 60

    def requests(self):
        def make_row():
            amount = self.mostly(
                self.randrange(5000), [None, -1, 0, 1, 107, 2_500_000_001], 0.25
            )
            months = self.mostly(self.choice([1, 3, 6]), [None, 0, 2, 12])
            client = self.client()
            risk_class = self.mostly(None, [self.code()], 0.4)
            return client, risk_class, amount, months, self.moment()

        rows = [make_row() for _ in range(160)]
        resubmitted = [
            (*row[:4], row[4] + timedelta(seconds=n)) for n, row in enumerate(rows[:13])
        ]
        misspelled = [(" c2\xa0", *rows[0][1:])]
        return with_seq(rows + resubmitted + misspelled)

    def csv_lines(self):
        headers = {
            "candidates": (
                "Client_ID,Ticker,Trend_180,Day_30,Day_90,Day_180,volatile,Sentiment,Buy/Not"
            ),
            "forecasts": "Ticker,Day_0,Day_30,Day_90,Day_180,Trend_180,Volatile",
            "sentiment": "Ticker,Sentiment,ss_rank",
            "prices": "Date,T0,XJQN.B,NA,NEW",
            "forecast_prices": "Date,T0,T3",
            "prices_old": "Date,T0",
        }
        for feed, header in headers.items():
            columns = header.split(",")
            files = {
                "2024-01-16/a.csv": self._csv_file(columns),
                "2024-01-16/b.csv": self._csv_file(
                    ["", "Note", *columns, *columns[:2]]
                ),
                "2024-01-16-late/a.csv": self._csv_file(columns),
                "2024-01-30/a.csv": self._csv_file(columns),
                "2024-01-30/lacking.csv": self._csv_file(columns[1:]),
                "2024-01-30/unclosed.csv": [f'"{header}', "1,2", "3"],
                "2024-01-30/headless.csv": ["", header, header],
                "2024-01-30/bare.csv": [header],
            }
            for name, lines in files.items():
                yield from (
                    (f"{feed}/{name}", 3 + 2 * n, text) for n, text in enumerate(lines)
                )

    def _csv_file(self, columns):
        columns = self.sample(columns, len(columns))
        lines = [self._csv_line(columns), *[""] * self.randint(0, 1)]
        for _ in range(22):
            line = self._csv_line([self._csv_cell(column) for column in columns])
            corrupted = [
                "",
                f"{line},",
                line.partition(",")[2],
                f'{line}"',
                f'"a"b{line}',
                lines[-1],
            ]
            lines.append(self.mostly(line, corrupted, 0.2))
        return lines

    def _csv_line(self, cells):
        def format_field(text):
            needs_quotes = '"' in text or "," in text or self.random() < 0.1
            return '"' + text.replace('"', '""') + '"' if needs_quotes else text

        return ",".join(map(format_field, cells))

    def _csv_cell(self, column):
        text_generators = {
            "Client_ID": self.client,
            "Ticker": self.ticker,
            "Trend_180": self.trend,
            "Sentiment": self.label,
            "Buy/Not": lambda: "Buy",
            "Note": lambda: 'said "so", twice',
        }
        if column in text_generators:
            return text_generators[column]() or "NA"
        if column == "Date":
            invalid = [
                "",
                "NA",
                "2023-02-29",
                "2023-1-05",
                "2023-12-28 ",
                "28/12/2023",
                "0000-01-01",
            ]
            return self.mostly(
                str(date(2023, 12, 26) + timedelta(self.randrange(9))), invalid
            )
        edge_cases = [
            "",
            "NA",
            "NaN",
            "2.0",
            "+.5",
            "3.",
            "-2E0",
            "0",
            "1e999",
            "3e10",
            "2.5",
            " 1",
            "1d",
        ]
        edge_cases += ["#VALUE!", "1,204.50", "Infinity", "nan", "0x10", "٣", "."]
        is_code = column in ("volatile", "Volatile", "ss_rank", "")
        return self.mostly(
            str(self.randint(1, 3) if is_code else self.randint(9, 999) / 4), edge_cases
        )
