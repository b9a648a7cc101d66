"""Column rules shared by the operators.

Each function returns a ``Column`` built from Spark's own expressions, so the
rules stay inside whole-stage code generation wherever they are used.
"""

from tidemark.functions.text import (day_of, join_ids, null_to_empty, split_ids,
                                      truncate_text, TRUNCATE_LIMIT)
from tidemark.functions.status import map_raw_status, gc_status, gc_summary, GC_SUMMARY
from tidemark.functions.signing import hmac_sha256_hex, signature_from_key_file, signature_of
from tidemark.functions.json import compact_json, is_json_object

__all__ = [
    "day_of", "join_ids", "null_to_empty", "split_ids", "truncate_text", "TRUNCATE_LIMIT",
    "map_raw_status", "gc_status", "gc_summary", "GC_SUMMARY",
    
    "hmac_sha256_hex", "signature_of", "signature_from_key_file", "compact_json", "is_json_object",
]
