"""Resumable period-by-period runs over a versioned state table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cumulo.sources.store import VersionedTable


def first_period_to_run(store: VersionedTable, periods: Sequence,
                        fingerprints: dict | None = None) -> int:
    """Index of the first period that must be computed, again or for the first time.

    That is one that is uncommitted, whose facts changed since its commit, or
    whose previous period was committed anew since: a repair that was stopped
    half-way goes on where it stopped.  Every later period depends on it.
    """
    done = store.committed()
    parent = None
    for i, p in enumerate(periods):
        if str(p) not in done:
            return i
        origin = store.fingerprint(p, done) or {}
        if i and origin.get("parent") != parent:
            return i
        if fingerprints is not None and origin.get("facts") != fingerprints.get(str(p)):
            return i
        parent = _attempt_name(done[str(p)])
    return len(periods)


def _attempt_name(attempt: str | None) -> str | None:
    return attempt.rsplit("/", 1)[1] if attempt else None


def roll_forward(store: VersionedTable, periods: Sequence,
                 step: Callable[[object, DataFrame | None], DataFrame],
                 fingerprints: dict | None = None, max_steps: int | None = None) -> list:
    """Run ``step(period, previous_state)`` for each period that needs it, committing each.

    The previous state is always read back from the newest complete attempt of
    the prior period, so an interrupted write is never an input, and the plan
    of each step starts from Parquet rather than growing with the loop.  Each
    commit records the attempt it was made from.  ``max_steps`` bounds the work
    done by this call (a scheduled slice of a long backfill); calling again
    resumes where it stopped.  Each of ``fingerprints`` gives the ``rows`` of its
    period, from which the state's buckets are sized.  Returns the periods that are now up to date.
    """
    if fingerprints:
        store.size_buckets(sum(facts["rows"] for facts in fingerprints.values()))
    start = first_period_to_run(store, periods, fingerprints)
    stop = len(periods) if max_steps is None else min(len(periods), start + max_steps)
    attempt = store.committed()[str(periods[start - 1])] if 0 < start < stop else None
    prev = store.read_attempt(attempt) if attempt else None
    for p in periods[start:stop]:
        origin = {"parent": _attempt_name(attempt), "facts": (fingerprints or {}).get(str(p))}
        attempt = store.commit(step(p, prev), p, fingerprint=origin, previous_attempt=attempt)
        prev = store.read_attempt(attempt)
    return list(periods[:stop])
