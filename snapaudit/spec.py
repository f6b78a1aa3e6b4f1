"""Names of the keys and special columns of a snapshot table.

Operators never hard-code column names; they read them from a spec so the
same diff works on any dataset made of parent records (disclosures) and
their lines. ``DISCLOSURE_SPEC`` describes the well chemical disclosure
dataset this package was built for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Header columns of a disclosure: values that are meant to be constant
# across all lines of one disclosure (the two key columns included).
HEADER_COLUMNS = (
    "APINumber", "UploadKey", "Latitude", "TotalBaseWaterVolume",
    "CountyName", "CountyNumber", "FederalWell", "IndianWell",
    "JobEndDate", "JobStartDate", "Longitude",
    "OperatorName", "StateName", "StateNumber", "TVD",
    "TotalBaseNonWaterVolume", "WellName",
)

# Columns whose text is meant to be a number.
NUMBER_COLUMNS = (
    "Latitude", "Longitude", "TVD", "TotalBaseWaterVolume", "TotalBaseNonWaterVolume",
    "PercentHighAdditive", "PercentHFJob", "MassIngredient",
)

# Columns whose text is meant to be a time, and those meant to be true or false.
TIME_COLUMNS = ("JobStartDate", "JobEndDate")
FLAG_COLUMNS = ("FederalWell", "IndianWell")


@dataclass(frozen=True)
class SnapshotSpec:
    """Column roles in a snapshot table.

    A *well* is one value of ``well``; a *disclosure* is one
    (``well``, ``upload``) pair; a *line* is one row, matched across
    snapshots by ``line``. ``date`` identifies the snapshot a row belongs
    to and ``lineage`` the file it came from; neither is ever compared.
    """

    well: str = "APINumber"
    upload: str = "UploadKey"
    line: str = "IngredientKey"
    lineage: str = "raw_filename"
    date: str = "snapshot_date"
    operator: str = "OperatorName"
    job_end: str = "JobEndDate"
    cas: str = "CASNumber"
    header: tuple[str, ...] = field(default=HEADER_COLUMNS)
    numbers: tuple[str, ...] = field(default=NUMBER_COLUMNS)
    times: tuple[str, ...] = field(default=TIME_COLUMNS)
    flags: tuple[str, ...] = field(default=FLAG_COLUMNS)
    mass: str = "MassIngredient"
    ingredient: str = "IngredientName"
    state: str = "StateName"
    county: str = "CountyName"

    @property
    def disclosure(self) -> list[str]:
        return [self.well, self.upload]

    def compared(self, columns) -> list[str]:
        """Columns that make up a row's content, in table order."""
        ignored = {self.date, self.lineage}
        return [c for c in columns if c not in ignored]

    def header_fields(self) -> list[str]:
        """Header columns other than the disclosure key."""
        return [c for c in self.header if c not in (self.well, self.upload)]


DISCLOSURE_SPEC = SnapshotSpec()
