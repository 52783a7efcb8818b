"""Straightforward per-line Python reading of tracking lines, used to check
the Spark jobs."""

from __future__ import annotations

import re
import urllib.parse
from decimal import Decimal

SECONDS = re.compile(r"[0-9]+(\.[0-9]*)?")
STRAY = re.compile(r"%(?![0-9A-Fa-f]{2})")


def decode(text: str) -> str:
    return urllib.parse.unquote_plus(STRAY.sub("%25", text), errors="replace")


def parse_line(line: str):
    parts = line.split("\x01")
    if len(parts) != 3 or not SECONDS.fullmatch(parts[1]) or "?" not in parts[2]:
        return None
    server_ms = int(Decimal(parts[1]) * 1000)
    params = {}
    for piece in parts[2].split("?", 1)[1].split("&"):
        if "=" not in piece:
            continue
        key, value = piece.split("=", 1)
        if value == "":
            continue
        params[decode(key)] = decode(value)
    return parts[0], server_ms, params


def blank(value) -> bool:
    return value is None or value.strip() == ""
