"""Column expressions. Every function here maps Columns to a Column and runs
inside Spark's generated code; none is a Python UDF."""

from kestrel.functions.json_lines import (
    STRING_ARRAY_PATTERN,
    decode_string_array,
    is_string_array,
    json_array,
    json_element,
    strip_one_cr,
)
from kestrel.functions.nested import map_has_value, sorted_map
from kestrel.functions.render import (
    colon_line,
    concat_records,
    encode_records,
    format_postings,
    pair_label,
    tab_line,
    tuple_line,
)
from kestrel.functions.times import LOCAL_OFFSET, local_text_to_instant, local_year
from kestrel.functions.tokens import (
    DELIMITER_PATTERN,
    delimiter_tokens,
    space_tokens,
    split_field,
    whitespace_tokens,
    word_tokens,
)

__all__ = [
    "STRING_ARRAY_PATTERN",
    "DELIMITER_PATTERN",
    "LOCAL_OFFSET",
    "colon_line",
    "concat_records",
    "decode_string_array",
    "delimiter_tokens",
    "encode_records",
    "format_postings",
    "is_string_array",
    "json_array",
    "json_element",
    "local_text_to_instant",
    "local_year",
    "map_has_value",
    "pair_label",
    "sorted_map",
    "space_tokens",
    "split_field",
    "strip_one_cr",
    "tab_line",
    "tuple_line",
    "whitespace_tokens",
    "word_tokens",
]
