"""A small SAS transport (XPORT v5) file writer used to build test inputs."""

from __future__ import annotations

import math
import struct


def _ibm_double(x: float | None) -> bytes:
    """IEEE double to the 8-byte IBM 370 hexadecimal float SAS transport files use."""
    if x is None or (isinstance(x, float) and math.isnan(x)):
        return b"." + b"\x00" * 7
    if x == 0:
        return b"\x00" * 8
    sign = 0x80 if x < 0 else 0
    x = abs(x)
    exponent = 0
    while x >= 1:
        x /= 16
        exponent += 1
    while x < 1 / 16:
        x *= 16
        exponent -= 1
    fraction = int(x * (1 << 56))
    return bytes([sign | (exponent + 64)]) + fraction.to_bytes(7, "big")


def _card(text: str) -> bytes:
    data = text.encode("latin-1")
    assert len(data) <= 80
    return data.ljust(80, b" ")


def write_xport(path: str, columns: list[tuple[str, str, int]], rows: list[tuple],
                name: str = "ARRIVALS") -> None:
    """Write ``rows`` to ``path``; ``columns`` holds (name, 'num'|'char', length)."""
    stamp = "01JAN16:00:00:00"
    zeros = "0" * 30
    out = [_card("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!" + zeros + "  "),
           _card("SAS     SAS     SASLIB  9.1     Linux   " + " " * 24 + stamp),
           _card(stamp),
           _card("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!"
                 "000000000000000001600000000140  "),
           _card("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!" + zeros + "  "),
           _card("SAS     " + name.ljust(8)[:8] + "SASDATA 9.1     Linux   " + " " * 24 + stamp),
           _card(stamp + " " * 16 + " " * 40 + "DATA    "),
           _card("HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000"
                 + f"{len(columns):04d}" + "0" * 20 + "  ")]
    namestrs, pos = b"", 0
    for i, (col, kind, length) in enumerate(columns, start=1):
        namestrs += struct.pack(">hhhh8s40s8shhh2s8shhl52s", 1 if kind == "num" else 2, 0,
                                length, i, col.encode().ljust(8), b" " * 40, b" " * 8, 0, 0, 0,
                                b"  ", b" " * 8, 0, 0, pos, b"\x00" * 52)
        pos += length
    if len(namestrs) % 80:
        namestrs += b" " * (80 - len(namestrs) % 80)
    out.append(namestrs)
    out.append(_card("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!" + zeros + "  "))
    data = b""
    for row in rows:
        for (col, kind, length), value in zip(columns, row):
            if kind == "num":
                data += _ibm_double(value)
            else:
                data += (value or "").encode("latin-1")[:length].ljust(length, b" ")
    if len(data) % 80:
        data += b" " * (80 - len(data) % 80)
    out.append(data)
    with open(path, "wb") as fh:
        fh.write(b"".join(out))
