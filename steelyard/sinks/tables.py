"""Schemas of the dashboard tables, which are written by both batch and streaming jobs."""

from steelyard.sources.schemas import Table

AGREEMENT = Table(
    "agreement",
    {
        "report_date": "date",
        "ok": "decimal(30,0)",
        "all_rec": "bigint",
        "percent_good": "decimal(18,2)",
        "diff": "decimal(10,2)",
    },
)

MODE_SHARE = Table(
    "mode_share",
    {
        "report_date": "date",
        "scale_no": "int",
        "mode_code": "int",
        "total_day": "bigint",
        "percentage": "decimal(10,2)",
    },
)

CODE_MISSING = Table(
    "code_missing",
    {
        "report_date": "date",
        "total_hist": "bigint",
        "missing_hist": "bigint",
        "percent_missing": "int",
    },
)

CODE_REPORT = Table(
    "code_report",
    {
        "report_date": "date",
        "missing_live": "bigint",
        "total_hist": "bigint",
        "missing_hist": "bigint",
        "percent_missing": "int",
        "report_line": "string",
        "is_complete": "boolean",
    },
)
