"""Declared schemas of the raw tables and of the snapshot store.

The store keeps one table per feature group keyed on
``(sk_id_curr, feature_timestamp)``.  The fifteen features, read group by group
in table order, are the model's input order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

KEY = "sk_id_curr"
TS = "feature_timestamp"

APPLICATION_TRAIN = T.StructType(
    [
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("TARGET", T.LongType()),
        T.StructField("AMT_INCOME_TOTAL", T.DoubleType()),
        T.StructField("AMT_CREDIT", T.DoubleType()),
        T.StructField("AMT_ANNUITY", T.DoubleType()),
        T.StructField("DAYS_EMPLOYED", T.LongType()),
        T.StructField("APPLICATION_DATE", T.DateType()),
    ]
)

BUREAU = T.StructType(
    [
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("SK_ID_BUREAU", T.LongType()),
        T.StructField("CREDIT_ACTIVE", T.StringType()),
        T.StructField("DAYS_CREDIT_OVERDUE", T.DoubleType()),
        T.StructField("AMT_CREDIT_SUM", T.DoubleType()),
        T.StructField("AMT_CREDIT_SUM_DEBT", T.DoubleType()),
    ]
)

PREVIOUS_APPLICATION = T.StructType(
    [
        T.StructField("SK_ID_PREV", T.LongType()),
        T.StructField("SK_ID_CURR", T.LongType()),
        T.StructField("NAME_CONTRACT_STATUS", T.StringType()),
        T.StructField("AMT_APPLICATION", T.DoubleType()),
        T.StructField("AMT_CREDIT", T.DoubleType()),
    ]
)

RAW_SCHEMAS = {
    "application_train": APPLICATION_TRAIN,
    "bureau": BUREAU,
    "previous_application": PREVIOUS_APPLICATION,
}

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("sk_id_curr", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("channel", T.StringType()),
    ]
)

@dataclass(frozen=True)
class FeatureGroup:
    """One snapshot table of the store: its short name, table name and features."""

    name: str
    table: str
    features: tuple[tuple[str, T.DataType, str], ...]

    @property
    def feature_names(self) -> list[str]:
        return [f for f, _, _ in self.features]

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(KEY, T.LongType()), T.StructField(TS, T.TimestampNTZType())]
        fields += [T.StructField(f, t, True, {"comment": d}) for f, t, d in self.features]
        return T.StructType(fields)


_D = T.DoubleType()
_I = T.IntegerType()

APPLICATION = FeatureGroup(
    "application",
    "features_application",
    (
        ("amt_income_total", _D, "Declared yearly income of the applicant."),
        ("amt_credit", _D, "Credit amount asked for in the application."),
        ("amt_annuity", _D, "Yearly repayment the loan would require."),
        ("days_employed", _I, "Days employed before the application, negative; 365243 means not employed."),
        ("credit_income_ratio", _D, "Credit asked divided by income; missing when income is zero or unknown."),
        ("annuity_income_ratio", _D, "Yearly repayment divided by income; missing when income is zero or unknown."),
    ),
)

BUREAU_HISTORY = FeatureGroup(
    "bureau_history",
    "features_bureau_history",
    (
        ("num_prior_loans", _I, "Number of loans the credit bureau reports for the applicant."),
        ("num_active_loans", _I, "Number of those loans whose status is Active."),
        ("avg_days_credit_overdue", _D, "Mean days overdue over the bureau loans with a known value."),
        ("total_debt_to_credit_ratio", _D, "Outstanding debt summed over bureau loans, divided by their summed credit."),
    ),
)

PREVIOUS_LOANS = FeatureGroup(
    "previous_loans",
    "features_previous_loans",
    (
        ("num_previous_applications", _I, "Number of earlier applications by the applicant."),
        ("num_approved", _I, "Number of earlier applications that were approved."),
        ("num_refused", _I, "Number of earlier applications that were refused."),
        ("approval_rate", _D, "Approved earlier applications over all earlier applications."),
        ("avg_amt_application", _D, "Mean amount asked in earlier applications."),
    ),
)

GROUPS: tuple[FeatureGroup, ...] = (APPLICATION, BUREAU_HISTORY, PREVIOUS_LOANS)
FEATURES: list[str] = [f for g in GROUPS for f in g.feature_names]
