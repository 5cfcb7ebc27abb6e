"""Column functions: each maps Columns to a Column and runs inside whole-stage codegen."""

from emporia.functions.masking import mask_name, mask_phone
from emporia.functions.parsing import (after_map, is_json_object, plain_decimal, stamp_receive_time, whole_number)
from emporia.functions.text import dictionary_pattern, tokenize
from emporia.functions.time import (alert_minute_key, order_date_hour, report_dates, utc_date,
                                    utc_hour, user_age)

__all__ = [
    "after_map", "alert_minute_key", "dictionary_pattern", "is_json_object", "mask_name",
    "mask_phone", "order_date_hour", "plain_decimal", "report_dates", "stamp_receive_time",
    "tokenize", "user_age", "utc_date", "utc_hour", "whole_number",
]
