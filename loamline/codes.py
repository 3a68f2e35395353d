"""Codes and sentinel values stored in the master table. None of them is a SQL null."""

UPLAND_PROTOCOL = "VCSS"
WETLAND_PROTOCOL = "WEI"

# Placeholder protocol and event for a sample that matches no dated field visit.
UNRESOLVED = "TBD"

# Laboratory no-data markers are normalized to this value.
NO_DATA = "ND"

# Allowed values of data_flag.
NON_DETECT_FLAG = "<"
NO_FLAG = "Null"

# Sentinel for numeric fields that do not apply, such as the minimum of a texture class.
NOT_APPLICABLE = -999.0

# Allowed values of qc_status.
QC_UNCHECKED = 0
QC_SOUND = 1
QC_SUSPECT = 2
