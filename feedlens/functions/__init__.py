"""Column expressions shared by the jobs.  All are native Spark expressions,
so they stay inside whole-stage code generation."""

from feedlens.functions.expressions import (
    AGE_BANDS,
    action_count,
    age_group,
    ctr,
    day,
    gender_label,
    month_name,
    month_start,
    percent_text,
    url_file_name,
    week_start,
)

__all__ = [
    "AGE_BANDS",
    "action_count",
    "age_group",
    "ctr",
    "day",
    "gender_label",
    "month_name",
    "month_start",
    "percent_text",
    "url_file_name",
    "week_start",
]
