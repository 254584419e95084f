"""A plain-Python statement of the access-log line grammar, for brute-force checks.

Written independently of the Spark expressions: it walks the line
character by character.
"""

from __future__ import annotations

import re

TIME = re.compile(r"\[[^\] ]* [+-][0-9]{4}\]")


def tokens(line: str) -> list[str]:
    if line.endswith("\r"):
        line = line[:-1]
    out: list[str] = []
    i, n = 0, len(line)
    if n == 0:
        return out
    while True:
        m = TIME.match(line, i)
        if m:
            out.append(m.group(0))
            i = m.end()
        else:
            end = None
            if i < n and line[i] == '"':
                j = i + 1
                while True:
                    k = line.find('"', j)
                    if k < 0:
                        break
                    if k + 1 == n or line[k + 1] == " ":
                        end = k + 1
                        break
                    j = k + 1
            if end is None:
                k = line.find(" ", i)
                end = n if k < 0 else k
            out.append(line[i:end])
            i = end
        if i >= n or line[i] != " ":
            break
        i += 1
    return out


def is_valid(tk: list[str]) -> bool:
    if len(tk) < 24:
        return False
    if any(tk[p - 1] == "" for p in (1, 2, 4, 5, 6, 7, 8, 24)):
        return False
    if not (tk[2].startswith("[") and tk[2].endswith("]") and len(tk[2]) >= 2):
        return False
    for p in (9, 17):
        t = tk[p - 1]
        if not (t == "-" or (len(t) >= 2 and t.startswith('"') and t.endswith('"'))):
            return False
    return re.fullmatch(r"[0-9]*|-", tk[9]) is not None
