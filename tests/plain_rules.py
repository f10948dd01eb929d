"""Plain-Python statements of the CSV and market parsing rules, used as
brute-force checks of the Spark jobs on small inputs."""

from __future__ import annotations

import csv
import io
import json
import math
import re

NULL_TOKENS = {"", "NA", "nan", "NaN", "None", "N/A", "null"}
ROW_TYPES = [
    ("apelido", "string"), ("atleta_id", "bigint"), ("rodada_id", "int"), ("clube_id", "int"),
    ("posicao_id", "int"), ("status_id", "int"), ("pontos_num", "double"), ("preco_num", "double"),
    ("variacao_num", "double"), ("media_num", "double"), ("jogos_num", "int"), ("entrou_em_campo", "boolean"),
]
SEASON_PATH = re.compile(r"^(.*)/data/([0-9]{4})/([^/]+)$")
ROUND_NAME = re.compile(r"^rodada-([1-9][0-9]*)\.csv$")


def fields(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line), quotechar='"', doublequote=True, strict=False))


def _num(v: str):
    try:
        d = float(v)
    except ValueError:
        return None
    return None if math.isnan(d) else d


def convert(v, typ):
    if v is None or v in NULL_TOKENS:
        return None
    if typ == "string":
        return v
    if typ == "double":
        return _num(v)
    if typ == "boolean":
        low, d = v.lower(), _num(v)
        if low == "true" or d == 1:
            return True
        if low == "false" or d == 0:
            return False
        return None
    d = _num(v)
    if d is None or math.isinf(d) or d != math.floor(d):
        return None
    n = int(d)
    if typ == "int" and not -(2**31) <= n < 2**31:
        return None
    return n


def parse_file(path: str, content: str | None, year):
    """(rows, quarantined) of one file under the loading rules."""
    text = (content or "")
    if text.startswith("\ufeff"):
        text = text[1:]
    lines = re.split(r"\r?\n", text)
    header = [n.replace("atletas.", "") for n in fields(lines[0])] if lines[0] != "" else [""]
    rows, bad = [], []
    for i, line in enumerate(lines[1:], start=2):
        if line == "":
            continue
        f = fields(line)
        if len(f) > len(header):
            bad.append((path, i, len(f), len(header), line))
            continue
        values = {}
        for name, typ in ROW_TYPES:
            v = f[header.index(name)] if name in header and header.index(name) < len(f) else None
            values[name] = convert(v, typ)
        rows.append((path, i, year, *[values[n] for n, _ in ROW_TYPES]))
    return rows, bad


def classify(path: str):
    m = SEASON_PATH.match(path)
    season = int(m.group(2)) if m else None
    name = path.rsplit("/", 1)[-1]
    r = ROUND_NAME.match(name)
    return season, (int(r.group(1)) if r else None)


def load_round_files(files, seasons=range(2018, 2025)):
    rows, bad = [], []
    for path, content in files:
        season, rnd = classify(path)
        if season in set(seasons) and rnd is not None and 1 <= rnd <= 38:
            r, b = parse_file(path, content, season)
            rows += r
            bad += b
    return rows, bad


def _compact(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def flatten_element(element_pairs) -> list[tuple[str, str]]:
    """One-level flatten of an element given as ordered (key, value) pairs; a
    repeated name moves to the place of its later entry."""
    out: list[tuple[str, str]] = []

    def put(k, v):
        for j, (k2, _) in enumerate(out):
            if k2 == k:
                del out[j]
                break
        out.append((k, compact_value(v)))

    for k, v in element_pairs:
        if k == "gato_mestre":
            continue
        if isinstance(v, _Obj):
            for sk, sv in v:
                put(f"{k}_{sk}", sv)
        else:
            put(k, v)
    return out


class _Obj(list):
    """A JSON object kept as its ordered (key, value) pairs."""


def _to_plain(v):
    if isinstance(v, _Obj):
        return {k: _to_plain(x) for k, x in v}
    if isinstance(v, list):
        return [_to_plain(x) for x in v]
    return v


def parse_body(body: str):
    return json.loads(body, object_pairs_hook=lambda pairs: _Obj(pairs))


def flatten_snapshots(snapshots):
    """(snapshot_id, position, key, value) of the valid snapshots."""
    out = []
    for sid, status, body in snapshots:
        if status is None or not 200 <= status <= 299:
            continue
        try:
            doc = parse_body(body)
        except ValueError:
            continue
        if not isinstance(doc, _Obj):
            continue
        atletas = dict(doc).get("atletas")
        if not isinstance(atletas, list) or isinstance(atletas, _Obj):
            continue
        for pos, e in enumerate(atletas):
            if not isinstance(e, _Obj):
                continue
            for k, v in flatten_element([(k, x) for k, x in e]):
                out.append((sid, pos, k, v))
    return out


def compact_value(v) -> str:
    return _compact(_to_plain(v))
