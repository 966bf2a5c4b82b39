"""Column expressions shared by the operators; all run inside Spark's codegen."""

from rentwise.functions.labels import annotated_label, format_address, full_name
from rentwise.functions.numbers import rounded_mean, whole_days
from rentwise.functions.email import email_is_valid

__all__ = [
    "annotated_label",
    "email_is_valid",
    "format_address",
    "full_name",
    "rounded_mean",
    "whole_days",
]
