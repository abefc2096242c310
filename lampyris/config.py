"""Names and defaults shared by every stage."""

# The 23 electrical measures of a reading, in the order of the reading schema.
MEASURES = (
    "Phase1Voltage", "Line1Current", "Phase1PowerFactor", "Phase1ActivePower",
    "Phase1ApparentPower", "Phase1ReactivePower", "Phase2Voltage", "Line2Current",
    "Phase2PowerFactor", "Phase2ActivePower", "Phase2ApparentPower",
    "Phase2ReactivePower", "Phase3Voltage", "Line3Current", "Phase3PowerFactor",
    "Phase3ActivePower", "Phase3ApparentPower", "Phase3ReactivePower",
    "TotalActiveEnergy", "TotalReactiveEnergy", "TotalActivePower",
    "TotalApparentPower", "TotalReactivePower",
)

# Identifier properties, kept as text.
IDENTIFIERS = ("PODID", "ElectricPanelID", "TownCode")

# Other text properties some gateways send.
EXTRA_TEXT = ("FirmwareRev", "LampCount")

# Property values that mean "no value" (exact, case-sensitive).
NULL_TOKENS = ("", "null")

ENTITY = "PODID"
ENERGY = "TotalActiveEnergy"

# Detector defaults.
PCA_VARIANCE = 0.95
PCA_QUANTILE = 0.95
ZERO_ERROR = 1e-12
LOF_GRID = {"contamination": (0.01, 0.05), "n_neighbors": (10, 20, 30)}
IFOREST_GRID = {"contamination": (0.01, 0.05), "max_features": (0.5, 1.0), "n_estimators": (50, 100)}
IFOREST_SEED = 42
IFOREST_MAX_SAMPLES = 256
MIN_VOTES = 2
LABELS = ("anomaly_pca_label", "anomaly_iso_label", "anomaly_lof_label")

# Result rows appended to the results table.
RESULT_COLUMNS = ("PODID", "anomaly_pca_label", "anomaly_iso_label", "anomaly_lof_label",
                  "anomaly_ensemble", "insertion_time")
