"""Table and column names for the road-safety data."""

# Landing tables of raw reports, with values still stored as strings.
MONTHLY_SOURCES = (
    "casualty_counts",
    "accident_counts",
    "offence_points",
    "licence_holders",
)
CLASS_SOURCES = ("class_licences", "probation_licences", "vehicle_involvements")
LANDED_SOURCES = MONTHLY_SOURCES + CLASS_SOURCES

# Composite key of a monthly report.
PANEL_KEY = ("district_id", "month_start")

# Count columns for each monthly source.
CASUALTY_COUNTS = ("pds", "psg", "dri", "t_tfc_acc")
SEVERITY_COUNTS = ("soa_fatal", "soa_serious", "soa_slight")
COLLISION_COUNTS = ("vct_vehicle", "vct_pds", "vct_obj", "vct_noncol")
ACCIDENT_COUNTS = SEVERITY_COUNTS + COLLISION_COUNTS
OFFENCE_COUNTS = (
    "no_issue_warn_8_14pt",
    "no_issue_since_1984",
    "no_summon_15pt_more",
    "no_summon_since_1984",
    "no_dri_incur_pt_5yr",
)

# Licences are reported per holder type. Type 4 has no breakdown of its expired licences.
HOLDER_TYPE = "dri_license_holder_type_code"
HOLDER_TYPES = ("1", "2", "3", "4")
HOLDER_MEASURES = ("no_valid_lic", "no_nover_3yr_exp_lic", "no_over_3yr_exp_lic")
HOLDER_COUNTS = tuple(
    f"{measure}_type{code}"
    for measure in HOLDER_MEASURES
    for code in HOLDER_TYPES
    if code != "4" or measure == "no_valid_lic"
)

PANEL_COUNTS = CASUALTY_COUNTS + ACCIDENT_COUNTS + OFFENCE_COUNTS + HOLDER_COUNTS

# Licences per vehicle class: the two code columns, their model index columns, and the counts.
CODE_INDEXES = {"vehicle_class_code": "vehicle_class_index", "code": "code_index"}
CLASS_CODES = tuple(CODE_INDEXES)
CLASS_COUNTS = (
    "no_valid_learner",
    "no_valid_full_lic",
    "no_exp_learner",
    "no_exp_nover_3yr",
    "no_exp_over_3yr",
)

# The accident rate is collisions between vehicles per penalty-point warning.
RATE = "accident_rate"
NUMERATOR = "vct_vehicle"
DENOMINATOR = "no_issue_warn_8_14pt"
RATE_INPUTS = (NUMERATOR, DENOMINATOR)

# The 35 model input columns, in the order they appear in text files.
MODEL_COLUMNS = (
    *CASUALTY_COUNTS,
    "date_str",
    *ACCIDENT_COUNTS,
    *OFFENCE_COUNTS,
    *HOLDER_COUNTS,
    *CLASS_CODES,
    *CLASS_COUNTS,
    RATE,
)
MODEL_TYPES = {name: "int" for name in MODEL_COLUMNS} | {
    "date_str": "string",
    RATE: "double",
}
OBSERVATION_IDS = ("row_id", "authority_id", "district_id")

# Casualty type and severity counts, used as features for clustering and linear models.
PROFILE_COUNTS = CASUALTY_COUNTS + SEVERITY_COUNTS

FORECAST_YEAR = 2025
