"""Snapshot change audit on Spark.

A public dataset that is republished in full, again and again, hides its
edits: records vanish, headers are silently rewritten, lines come and go.
This package compares archived snapshots of such a dataset as DataFrame
jobs: it gates arrivals, finds removed and edited disclosures down to the
field, keeps a first-seen ledger of uploads and a cumulative change log,
and publishes dated archives and releases.
"""

from snapaudit.spec import SnapshotSpec, DISCLOSURE_SPEC

__all__ = ["SnapshotSpec", "DISCLOSURE_SPEC"]
