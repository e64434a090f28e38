"""SMART attribute registry: which attributes exist, which are empty, which a cohort reports.

Telemetry CSV files carry, for each attribute ``X``, a normalised value ``n_X``
followed by its raw value ``r_X``.  Null-pattern reports name the pair the other
way round and in upper case (``R_X`` before ``N_X``).
"""

from __future__ import annotations

# All 51 SMART attributes, in the column order of the daily CSV files.
ALL_ATTRIBUTES = (
    1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13,
    170, 171, 172, 173, 174, 177, 180, 181, 182, 183, 184,
    187, 188, 189, 190, 191, 192, 193, 194, 195, 196, 197, 198, 199, 200,
    204, 205, 206, 207, 211, 233, 240, 241, 242, 244, 245, 175, 232,
)

# The 17 attributes that are empty in every year; the clean layer drops them.
EMPTY_EVERYWHERE = (2, 3, 4, 6, 7, 8, 10, 11, 13, 189, 191, 193, 200, 204, 205, 207, 240)

# The 12 further attributes the target cohort MC1 never reports.
MC1_UNREPORTED = (175, 177, 181, 182, 190, 192, 232, 233, 241, 242, 244, 245)

# The target cohort of the feature table.
TARGET_COHORT = "MC1"

# Identity columns of a daily CSV record, before the measures.
CSV_ID_COLUMNS = ("disk_id", "ds", "model")

# Header of the failure label CSV.
LABEL_CSV_COLUMNS = ("model", "failure_time", "disk_id")

# Reason recorded for quarantined telemetry rows.
ALL_NULL_REASON = "ALL_SMART_ATTRIBUTES_NULL"

RETAINED_ATTRIBUTES = tuple(a for a in ALL_ATTRIBUTES if a not in EMPTY_EVERYWHERE)
MC1_ATTRIBUTES = tuple(a for a in RETAINED_ATTRIBUTES if a not in MC1_UNREPORTED)


def csv_measures(attributes=ALL_ATTRIBUTES) -> list[str]:
    """Lower-case measure names in CSV order: n_X then r_X per attribute."""
    return [f"{side}_{a}" for a in attributes for side in ("n", "r")]


def pattern_measures(attributes=ALL_ATTRIBUTES) -> list[str]:
    """Upper-case measure names in null-pattern order: R_X then N_X per attribute."""
    return [f"{side}_{a}" for a in attributes for side in ("R", "N")]


ALL_MEASURES = csv_measures(ALL_ATTRIBUTES)            # 102
RETAINED_MEASURES = csv_measures(RETAINED_ATTRIBUTES)  # 68
MC1_MEASURES = csv_measures(MC1_ATTRIBUTES)            # 44
CSV_COLUMNS = list(CSV_ID_COLUMNS) + ALL_MEASURES      # 105

assert len(ALL_ATTRIBUTES) == 51 and len(set(ALL_ATTRIBUTES)) == 51
assert len(RETAINED_ATTRIBUTES) == 34 and len(MC1_ATTRIBUTES) == 22
