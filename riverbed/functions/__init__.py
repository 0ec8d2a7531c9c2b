"""Column expressions shared by the operators: text, log lines, encodings, telemetry, JSON."""

from riverbed.functions.encoding import bytes_to_long, long_to_bytes, utf8_bytes
from riverbed.functions.iplog import DEFAULT_BLOCKLIST, ip_prefix, ip_prefix_of_bytes, on_blocklist
from riverbed.functions.jsonrows import finite_or_null, json_object
from riverbed.functions.text import decode_utf8, lower_text, tokens_of_lowered, with_tokens, word_tokens

__all__ = [
    "DEFAULT_BLOCKLIST",
    "bytes_to_long",
    "decode_utf8",
    "finite_or_null",
    "ip_prefix",
    "ip_prefix_of_bytes",
    "json_object",
    "long_to_bytes",
    "lower_text",
    "on_blocklist",
    "tokens_of_lowered",
    "utf8_bytes",
    "with_tokens",
    "word_tokens",
]
