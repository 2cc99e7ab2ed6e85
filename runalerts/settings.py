"""Rules of a deployment: scopes, teams, zone, message constants and run instants.

Everything the jobs would otherwise hard-code lives here as frozen dataclasses, so one
code path serves every environment. ``DEFAULT_SETTINGS`` describes the bundled sample
deployment (its databases, schemas, teams and the replay instants of its 2024 history).
A job without an explicit ``as_of`` uses the configured replay instant, or the clock when
the settings configure none (``Settings(..., failure_as_of=None)``).
"""

from __future__ import annotations

import datetime as dt
import json
from dataclasses import dataclass, field, fields, replace

UTC = dt.timezone.utc

# Task states a run can report, as the scheduler spells them.
SUCCEEDED = "SUCCEEDED"
FAILURE_STATES = ("FAILED", "FAILED_AND_AUTO_SUSPENDED", "CANCELLED", "SKIPPED")
OPEN_STATES = ("EXECUTING", "SCHEDULED")
KNOWN_STATES = (SUCCEEDED, *FAILURE_STATES, *OPEN_STATES)


@dataclass(frozen=True)
class FailureRules:
    """Which runs raise failure alerts and how the alerts are routed and worded."""

    databases: tuple[str, ...]
    schemas: tuple[str, ...]
    named_teams: tuple[str, ...]
    default_team: str
    states: tuple[str, ...] = FAILURE_STATES
    message_type: str = "TASK FAILED"
    place_suffix: str = " Los Angeles, USA"


@dataclass(frozen=True)
class CompletionRules:
    """Which runs count towards a month-start completion notice, and its wording."""

    databases: tuple[str, ...]
    schemas: tuple[str, ...]
    state: str = SUCCEEDED
    expected: int = 8
    workdays: tuple[str, ...] = ("1", "2")
    label_prefix: str = "WD"
    route_team: str = "Completion-Notice"
    success_message: str = "SuccessMessage"
    type_suffix: str = " Updated4"
    task_name: str = "Month-start data load completed"
    # Graph roots to watch; None watches every root in scope.
    roots: tuple[str, ...] | None = None


@dataclass(frozen=True)
class Places:
    """Where an environment keeps its own ledgers and message files."""

    failure_ledger: str | None = None
    failure_outbox: str | None = None
    success_ledger: str | None = None
    success_outbox: str | None = None


@dataclass(frozen=True)
class Settings:
    """All rules of one deployment plus the instants its replays run at."""

    failure: FailureRules
    completion: CompletionRules
    tz: str = "America/Los_Angeles"
    places: Places = Places()
    # Instants used when a job is replayed without an explicit as_of.
    failure_as_of: dt.datetime | None = None
    completion_as_of: dt.datetime | None = None
    # Streams report failures completed at or after this instant.
    stream_since: dt.datetime | None = None
    # The failure ledger covers failures completed before this instant; None means all of them.
    ledger_until: dt.datetime | None = None
    # Replay window of the completion backfill and its audits (local dates, inclusive).
    backfill_start: dt.date = dt.date(2024, 1, 1)
    backfill_end: dt.date = dt.date(2024, 12, 31)
    # Largest side, in rows, that a join may broadcast after its size was checked.
    broadcast_row_limit: int = 2_000_000
    graph_roots: tuple[str, ...] = field(default_factory=tuple)

    def with_as_of(self, failure: dt.datetime | None = None, completion: dt.datetime | None = None) -> Settings:
        return replace(
            self,
            failure_as_of=failure or self.failure_as_of,
            completion_as_of=completion or self.completion_as_of,
        )


def load_settings(path: str, base: Settings | None = None) -> Settings:
    """Settings of a deployment from a JSON file on this machine; see ``parse_settings``."""
    with open(path) as source:
        return parse_settings(source.read(), base)


def parse_settings(text: str, base: Settings | None = None) -> Settings:
    """Settings of a deployment from a JSON text that names what differs from ``base``.

    The keys are those of ``Settings``, with objects for ``failure``, ``completion`` and ``places``; lists become
    tuples, and instants and dates are ISO texts. Replay instants of the sample deployment do not
    carry over. An unknown key is an error.
    """

    def read(known: object, given: dict) -> dict:
        unknown = set(given) - {f.name for f in fields(known)}
        if unknown:
            raise ValueError(f"unknown settings: {', '.join(sorted(unknown))}")
        return {k: tuple(v) if isinstance(v, list) else v for k, v in given.items()}

    base = base or replace(DEFAULT_SETTINGS, failure_as_of=None, completion_as_of=None, stream_since=None, ledger_until=None)
    given = read(base, json.loads(text))
    for part in ("failure", "completion", "places"):
        if part in given:
            given[part] = replace(getattr(base, part), **read(getattr(base, part), given[part]))
    for name in ("failure_as_of", "completion_as_of", "stream_since", "ledger_until"):
        if given.get(name):
            value = dt.datetime.fromisoformat(given[name])
            given[name] = value if value.tzinfo else value.replace(tzinfo=UTC)
    for name in ("backfill_start", "backfill_end"):
        if given.get(name):
            given[name] = dt.date.fromisoformat(given[name])
    return replace(base, **given)


def resolve_as_of(as_of: dt.datetime | None, default: dt.datetime | None) -> dt.datetime:
    """The run instant: the argument, else the configured replay instant, else now (UTC)."""
    chosen = as_of or default or dt.datetime.now(UTC)
    if chosen.tzinfo is None:
        chosen = chosen.replace(tzinfo=UTC)
    return chosen


DEFAULT_SETTINGS = Settings(
    failure=FailureRules(
        databases=("CORE_PRD_REPORTING", "CORE_PRD_ANALYTICS"),
        schemas=("FULFILLMENT", "DELIVERY"),
        named_teams=("Freight-Operations",),
        default_team="Demand-Planning",
    ),
    completion=CompletionRules(
        databases=("CORE_PRD_REPORTING",),
        schemas=("FULFILLMENT",),
    ),
    failure_as_of=dt.datetime(2024, 12, 5, 7, 0, tzinfo=UTC),
    completion_as_of=dt.datetime(2024, 12, 3, 7, 0, tzinfo=UTC),
    stream_since=dt.datetime(2024, 12, 1, 0, 0, tzinfo=UTC),
    ledger_until=dt.datetime(2024, 12, 1, 0, 0, tzinfo=UTC),
    # The graph whose history is read by root id, besides those named in the success ledger.
    graph_roots=("00000000-0000-4000-8000-0000000005a1",),
)
