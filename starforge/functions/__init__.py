"""Column-level cleansing rules built from Spark SQL built-ins."""

from starforge.functions.cleansing import (
    category_id,
    decode_crm_gender,
    decode_erp_gender,
    decode_marital_status,
    decode_product_line,
    drop_prefix_any_case,
    fill_missing,
    normalized_code,
    parse_yyyymmdd,
    product_number,
    repair_price,
    repair_sales,
    standardize_country,
    strip_line_breaks,
    trim_spaces,
    untrimmed,
)

__all__ = [
    "category_id", "decode_crm_gender", "decode_erp_gender", "decode_marital_status",
    "decode_product_line", "drop_prefix_any_case", "fill_missing", "normalized_code",
    "parse_yyyymmdd", "product_number", "repair_price", "repair_sales",
    "standardize_country", "strip_line_breaks", "trim_spaces", "untrimmed",
]
