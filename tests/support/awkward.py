"""Generate a small edge-case snapshot that satisfies primary key constraints but is otherwise deliberately dirty.

All data is synthetic, including the email addresses, passwords and malformed CSV records.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from soundmart.routines import names
from soundmart.schema import BIGINT, CLOCK, DATE, INT, MONEY, Domain, Table
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    CSV_RECORDS,
    DELIVERED_TABLES,
    LIKES,
    PAYMENTS,
    PLANS,
    PLAYLISTS,
    PLAYS,
    ROUTINE_CALLS,
    SUBSCRIPTIONS,
    TRACKS,
    USERS,
)

IDS = [-(2**62), -3, 0, 1, 2, 3, 5, 8, 13, 21, 2**62, 2**62 + 1]
TEXTS = [
    "Echo",
    "echo",
    " Echo ",
    "",
    " ",
    "NULL",
    'say "hi"',
    "a,b",
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "🎧" * 255,
]
OVERLONG_TEXT = "🎧" * 256

ROUTINE_ARGUMENTS = {
    names.ADD_LIKE: ("userid", "trackid"),
    names.REMOVE_LIKE: ("userid", "trackid"),
    names.PROCESS_PAYMENT: ("userid", "amount", "method", "plan_id"),
    names.CREATE_ALBUM: ("title", "artistid", "genre", "releasedate"),
    names.CREATE_ARTIST: ("name", "genre"),
    names.CREATE_PLAYLIST: ("userid", "title", "creationdate"),
    names.DELETE_ALBUM: ("albumid",),
    names.DELETE_ARTIST: ("artistid",),
    names.UPDATE_EMAIL: ("userid", "email"),
    names.RENAME_PLAYLIST: ("playlistid", "title"),
    names.MOVE_TRACK: ("trackid", "albumid"),
    names.CHECK_STATUS: ("userid",),
}

_GENRES = ["rock", "Rock ", " ROCK", "jazz", "all", "unknown", "", "  "]
_DURATIONS = [
    "00:03:20",
    "23:59:59",
    "00:00:00",
    "1900-01-01 00:04:05",
    "00:01:00.75",
    "24:00:00",
    "00:03:20\n",
]
_PRICES = [
    Decimal("0.00"),
    Decimal("5.00"),
    Decimal("10.99"),
    None,
    Decimal("0.01"),
    Decimal("-2.00"),
]
_AMOUNTS = [
    *map(
        Decimal,
        (
            "5.00",
            "5.00",
            "20.50",
            "10.99",
            "-10.99",
            "0.00",
            "99999999.99",
            "-99999999.99",
        ),
    )
]
_CALL_AMOUNTS = [
    *map(
        Decimal, ("5", "0.005", "-0.005", "99999999.9949", "99999999.995", "-250000000")
    )
]
_DAYS = [
    start + timedelta(offset)
    for start in (
        date(2022, 12, 30),
        date(2023, 1, 29),
        date(2023, 2, 27),
        date(2023, 12, 30),
        date(2024, 1, 30),
    )
    for offset in range(4)
] + [date(2024, 2, 29), date(2024, 3, 1)]

# (valid, invalid) CSV field values for each domain.
_FIELDS = {
    BIGINT: (
        ["1", "2", '"3"', "+5", "008", "-3", "", *map(str, range(30, 40))],
        ["1.0", " 1", '""', str(2**63), "१"],
    ),
    INT: (["7", "-1", "", str(2**31 - 1)], [str(2**31), "1e3"]),
    MONEY: (
        ["5", "20.5", "0.005", "-0.005", "99999999.994", "1." + "0" * 50, ""],
        ["99999999.995", ".5", "5.", "NaN"],
    ),
    DATE: (
        ["2023-01-31", "2024-02-29", '"2023-06-01"', ""],
        ["2023-02-29", "2023-1-1", "2023-01-01 ", "20230101"],
    ),
    CLOCK: (
        ["00:03:20", "1900-01-01 23:59:59.5", ""],
        ["24:00:00", "1900-01-02 00:00:01", "00:60:00"],
    ),
}
_TEXT_FIELDS = (
    ["Echo", " x ", "", '""', "NULL", '"a,""b"""', '"two\nlines"', "c:\\", "🎧" * 50],
    [OVERLONG_TEXT, "m" * 51],
)


def generate_edge_case_tables(seed: int = 0) -> dict[Table, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    pick = generator.pick
    pick_foreign_key = generator.pointer
    pick_date = generator.day
    logins = [*TEXTS[:5], "a@b.example", "A@B.example ", "É", "é", *"pqrs"]
    return {
        USERS: [(key, pick(logins), pick(logins), "made-up") for key in IDS],
        ARTISTS: [(key, pick(TEXTS[:5]), pick(_GENRES)) for key in [*IDS, 50, 51]],
        ALBUMS: [
            (key, pick(TEXTS), pick_foreign_key(), pick(_GENRES), pick_date())
            for key in IDS
        ],
        TRACKS: [
            (
                key,
                title,
                pick_foreign_key(),
                pick_foreign_key(),
                pick([0, 7, 10**9]),
                pick(_DURATIONS),
                pick_date(),
            )
            for key, title in zip(IDS, TEXTS, strict=True)
        ],
        PLAYLISTS: [(key, pick_foreign_key(), pick(TEXTS), pick_date()) for key in IDS],
        LIKES: [(3 * key, pick_foreign_key(), pick_foreign_key()) for key in range(80)],
        PLANS: [
            (key, pick(TEXTS[:2]), price, pick(TEXTS))
            for key, price in enumerate(_PRICES)
        ],
        PAYMENTS: [
            (
                7 * key - 50,
                pick_foreign_key(),
                pick(_AMOUNTS),
                pick_date(),
                generator.plan(),
                pick(_GENRES),
            )
            for key in range(90)
        ],
        SUBSCRIPTIONS: generator.with_copies(
            [
                (pick_foreign_key(), generator.plan(), pick_date(), pick_date())
                for _ in range(40)
            ]
        ),
        PLAYS: generator.with_copies(
            [generator.play(5 * key - 20) for key in range(400)]
        ),
        ROUTINE_CALLS: generator.shuffled(
            [generator.call(3 * seq - 10) for seq in range(400)]
        ),
        CSV_RECORDS: [generator.record(2 * key) for key in range(450)],
    }


def call(
    seq: int,
    routine: str,
    called_at: datetime = datetime(2024, 2, 29, 12),
    **arguments: object,
) -> tuple:
    """Build a `routine_calls` row, with nulls for any omitted arguments."""
    values = {"seq": seq, "routine": routine, "called_at": called_at, **arguments}
    return tuple(values.get(name) for name in ROUTINE_CALLS.columns)


class _EdgeCaseGenerator(random.Random):
    def pick(self, values: Sequence[object]) -> object:
        return None if self.random() < 0.08 else self.choice(values)

    def pointer(self) -> object:
        return self.pick([*IDS, 50, 99])

    def plan(self) -> object:
        return self.pick([*range(len(_PRICES)), 1, 2, 99])

    def day(self) -> object:
        return self.pick(_DAYS)

    def moment(self) -> datetime:
        return datetime.combine(
            self.choice(_DAYS), self.choice([datetime.min.time(), datetime.max.time()])
        )

    def shuffled(self, rows: list[tuple]) -> list[tuple]:
        return self.sample(rows, len(rows))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return self.shuffled(
            rows + self.choices(rows, k=len(rows) // 4) + rows[:1] * (len(rows) // 2)
        )

    def play(self, play_id: int) -> tuple:
        return (
            play_id,
            self.pointer(),
            self.pointer(),
            self.day(),
            self.pick([1, 1, 2, 0, -1, 60, 150]),
            self.moment(),
        )

    def call(self, seq: int) -> tuple:
        routine = self.choice(
            [*ROUTINE_ARGUMENTS, *[names.ADD_LIKE, names.REMOVE_LIKE] * 3]
        )
        return call(
            seq,
            routine,
            self.moment(),
            **{name: self._argument(name) for name in ROUTINE_ARGUMENTS[routine]},
        )

    def record(self, record_id: int) -> tuple:
        table = self.choice([*DELIVERED_TABLES, PAYMENTS, PAYMENTS])
        file_number = self.randrange(6)
        layouts = [
            table.columns[::-1],
            table.columns[1:],
            [*table.columns[:-1], "extra", table.columns[0]],
        ]
        columns = (
            layouts[file_number]
            if table is PAYMENTS and file_number < len(layouts)
            else table.columns
        )
        is_clean = file_number > 3
        text = ",".join(
            self._field(table.domains.get(name), is_clean) for name in columns
        )
        if not is_clean and self.random() < 0.2:
            text = self.choice([f"{text},", f'{text}"', f'"{text}', f"{text}\n", ""])
        target_table = table.name if record_id else "unheard_of"
        return (
            record_id,
            f"{table.name}_{file_number}.csv",
            target_table,
            ",".join(columns).title(),
            text,
        )

    def _argument(self, name: str) -> object:
        if name == "plan_id":
            return self.plan()
        if name.endswith("id"):
            return self.pointer()
        if name.endswith("date"):
            return self.day()
        return self.pick(
            _CALL_AMOUNTS if name == "amount" else [*TEXTS[:3], *TEXTS, OVERLONG_TEXT]
        )

    def _field(self, domain: Domain | None, is_clean: bool) -> str:
        valid, invalid = _FIELDS.get(domain, _TEXT_FIELDS)
        return self.choice(valid if is_clean or self.random() < 0.85 else invalid)
