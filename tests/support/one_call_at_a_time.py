"""In-memory reference implementation of the twelve routines, running calls sequentially as a database would."""

from __future__ import annotations

from collections import namedtuple
from collections.abc import Mapping, Sequence
from decimal import ROUND_HALF_UP, Decimal

from soundmart.schema import Table
from soundmart.tables import (
    ALBUMS,
    ARTISTS,
    LIKES,
    PAYMENTS,
    PLANS,
    PLAYLISTS,
    ROUTINE_CALLS,
    SNAPSHOT_TABLES,
    SUBSCRIPTIONS,
    TRACKS,
    USERS,
)

Call = namedtuple("Call", ROUTINE_CALLS.columns)


class ReferenceService:
    def __init__(self, tables: Mapping[Table, Sequence[tuple]]):
        self.tables = {
            table: {
                row[0]: dict(zip(table.columns, row, strict=True))
                for row in tables.get(table, [])
            }
            for table in SNAPSHOT_TABLES
        }
        self.sequences = {
            table: max(rows, default=0) for table, rows in self.tables.items()
        }
        self.subscriptions = list(tables.get(SUBSCRIPTIONS, []))

    def run(self, calls: Sequence[tuple]) -> dict[int, str]:
        """Execute the calls in `seq` order and return their outcomes keyed by `seq`."""
        return {
            call.seq: getattr(self, call.routine)(call)
            for call in sorted(map(Call._make, calls))
        }

    def rows(self, table: Table) -> list[tuple]:
        if table is SUBSCRIPTIONS:
            return self.subscriptions
        return [tuple(row.values()) for row in self.tables[table].values()]

    def add_like(self, call: Call) -> str:
        if self._likes_of(call):
            self.sequences[LIKES] += 1
            return "User already liked this track."
        return self._insert(LIKES, call.userid, call.trackid)

    def remove_like(self, call: Call) -> str:
        like_ids = self._likes_of(call)
        for like_id in like_ids:
            del self.tables[LIKES][like_id]
        return (
            "deleted"
            if like_ids
            else "No like was found for this user and track combination."
        )

    def process_payment(self, call: Call) -> str:
        call_date = call.called_at.date()
        plan_id = call.plan_id if call.plan_id in self.tables[PLANS] else None
        amount = (
            None
            if call.amount is None
            else call.amount.quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        if (
            self._insert(PAYMENTS, call.userid, amount, call_date, plan_id, call.method)
            == "rejected"
        ):
            return "rejected"
        if plan_id is None:
            return "Payment accepted but the plan was not found."
        end_date = call_date.replace(
            call_date.year + 1,
            day=min(call_date.day, 28) if call_date.month == 2 else call_date.day,
        )
        self.subscriptions.append((call.userid, plan_id, call_date, end_date))
        return "Payment accepted and subscription updated."

    def create_new_album(self, call: Call) -> str:
        return self._insert(
            ALBUMS, call.title, call.artistid, call.genre, call.releasedate
        )

    def create_new_artist(self, call: Call) -> str:
        return self._insert(ARTISTS, call.name, call.genre)

    def create_new_playlist(self, call: Call) -> str:
        return self._insert(PLAYLISTS, call.userid, call.title, call.creationdate)

    def delete_album(self, call: Call) -> str:
        return self._delete(ALBUMS, call.albumid, TRACKS)

    def delete_artist(self, call: Call) -> str:
        return self._delete(ARTISTS, call.artistid, TRACKS, ALBUMS)

    def update_user_email(self, call: Call) -> str:
        return self._update(USERS, call.userid, email=call.email)

    def update_playlist_title(self, call: Call) -> str:
        return self._update(PLAYLISTS, call.playlistid, title=call.title)

    def add_track_to_album(self, call: Call) -> str:
        return self._update(TRACKS, call.trackid, albumid=call.albumid)

    def check_subscription_status(self, call: Call) -> str:
        end_dates = [
            end
            for user_id, _, _, end in self.subscriptions
            if user_id is not None and user_id == call.userid
        ]
        if not end_dates or None in end_dates:
            return "No active subscription"
        return (
            "Subscription expired"
            if max(end_dates) < call.called_at.date()
            else "Subscription active"
        )

    def _likes_of(self, call: Call) -> list[int]:
        pair = (call.userid, call.trackid)
        return [
            key
            for key, row in self.tables[LIKES].items()
            if None not in pair and tuple(row.values())[1:] == pair
        ]

    def _insert(self, table: Table, *values: object) -> str:
        self.sequences[table] += 1
        row = dict(zip(table.columns, (self.sequences[table], *values), strict=True))
        if not self._allows(table, row):
            return "rejected"
        self.tables[table][self.sequences[table]] = row
        return "inserted"

    def _update(self, table: Table, key: int | None, **values: object) -> str:
        if key not in self.tables[table]:
            return "not found"
        if not self._allows(table, values):
            return "rejected"
        self.tables[table][key].update(values)
        return "updated"

    def _delete(self, table: Table, key: int | None, *child_tables: Table) -> str:
        if key not in self.tables[table]:
            return "not found"
        if any(
            row[table.key[0]] == key
            for child in child_tables
            for row in self.tables[child].values()
        ):
            return "rejected"
        del self.tables[table][key]
        return "deleted"

    def _allows(self, table: Table, values: Mapping[str, object]) -> bool:
        parent_tables = {
            fk.columns[0]: self.tables[fk.parent] for fk in table.foreign_keys
        }
        return not any(
            (column in parent_tables and value not in parent_tables[column])
            or (
                isinstance(value, str) and len(value) > table.domains[column].max_length
            )
            or (isinstance(value, Decimal) and abs(value) >= 10**8)
            for column, value in values.items()
            if value is not None
        )
