"""Deployment settings of the sync jobs.

The defaults describe the workspace the jobs were built for: its two channel
categories, the webhook secret shared with the board publisher, the clock
values of a run and the publisher's batching limits.  Every job takes a
``Settings`` so a deployment can override any of them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class Settings:
    # Channel category holding active projects, and the archive category.
    projects_category: str = "100000000000000001"
    archive_category: str = "100000000000000002"
    # Shared HMAC secret of the webhook and the header carrying the signature.
    webhook_secret: str = "demo-hook-secret-5c1f"
    # When set, the secret is read from this file on the executors instead, so
    # it never appears in query plans or event logs; webhook_secret is unused.
    webhook_secret_file: str | None = None
    signature_header: str = "x-kanban-signature-256"
    # Clock of the run: 'now' as the publisher renders it, and the day used
    # for absence tombstones and manual edits.
    now: str = "2026-12-01T00:00:00+00:00"
    today: dt.date = dt.date(2026, 12, 1)
    # Snapshot generation the full and incremental syncs apply, and the
    # cursor of the incremental sync before this run.
    sync_generation: int = 1
    delta_cursor: str = "2026-06-01T00:00:00+00:00"
    change_cursor: str = "2026-11-13T00:00:00+00:00"
    # Publisher limits: tasks per bulk envelope and tombstones per cycle.
    chunk_size: int = 50
    tombstone_cap: int = 100
    # Consecutive failed deliveries after which an endpoint counts as disabled.
    failure_limit: int = 5
    # Rows per bucket of the order column in skew-safe ordered scans.
    scan_bucket: int = 1 << 16


DEFAULT = Settings()
