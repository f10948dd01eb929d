"""DuckDB statements that state what the market jobs return.

They read the eleven keys at the top level of each element, which is what the
flattened element holds as long as no nested object spells one of those names
(true of the market responses: only ``scout`` and ``gato_mestre`` nest)."""

from __future__ import annotations

from scoutline.plans.exploration_sql import curated_ctes

_REASON = """CASE
    WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'status'
    WHEN NOT coalesce(json_valid(body), false) THEN 'not_json'
    WHEN json_type(body) <> 'OBJECT' OR coalesce(json_type(body, '$.atletas'), '') <> 'ARRAY' THEN 'no_atletas'
  END"""

MARKET_REJECTED_SNAPSHOTS_SQL = f"""
SELECT snapshot_id, fetched_at, http_status, reason FROM (
  SELECT *, {_REASON} AS reason FROM market_snapshots
) WHERE reason IS NOT NULL"""

_INTEGER = ("jogos_num", "rodada_id", "clube_id", "posicao_id", "status_id")
_DOUBLE = ("pontos_num", "media_num", "variacao_num", "preco_num")
_NUMERIC = "('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')"


def _whole(k: str, typ: str) -> str:
    t = f"json_type(e, '$.{k}')"
    d = f"TRY_CAST(json_extract_string(e, '$.{k}') AS DOUBLE)"
    return f"CASE WHEN {t} IN {_NUMERIC} AND {d} = floor({d}) THEN TRY_CAST({d} AS {typ}) END AS {k}"


def _double(k: str) -> str:
    t = f"json_type(e, '$.{k}')"
    d = f"TRY_CAST(json_extract_string(e, '$.{k}') AS DOUBLE)"
    return f"CASE WHEN {t} IN {_NUMERIC} AND NOT isnan({d}) THEN {d} END AS {k}"


INGEST_MARKET_SNAPSHOTS_SQL = f"""
WITH valid AS (
  SELECT * FROM market_snapshots WHERE {_REASON} IS NULL
), elements AS (
  SELECT snapshot_id, fetched_at, CAST(p AS INTEGER) AS position,
         json_extract(body, '$.atletas[' || p || ']') AS e
  FROM valid, range(CAST(json_array_length(body, '$.atletas') AS BIGINT)) t(p)
)
SELECT snapshot_id, fetched_at, position,
       {_whole('jogos_num', 'INTEGER')}, {_whole('atleta_id', 'BIGINT')}, {_whole('rodada_id', 'INTEGER')},
       {_whole('clube_id', 'INTEGER')}, {_whole('posicao_id', 'INTEGER')}, {_whole('status_id', 'INTEGER')},
       {_double('pontos_num')}, {_double('media_num')}, {_double('variacao_num')}, {_double('preco_num')},
       CASE WHEN json_type(e, '$.apelido') = 'VARCHAR' THEN json_extract_string(e, '$.apelido') END AS apelido
FROM elements WHERE json_type(e) = 'OBJECT'"""

MARKET_STATUS_COUNTS_SQL = f"""WITH m AS ({INGEST_MARKET_SNAPSHOTS_SQL})
SELECT snapshot_id, status_id, min(fetched_at) AS fetched_at, count(*) AS players FROM m GROUP BY snapshot_id, status_id"""

MARKET_LATEST_STATE_SQL = f"""WITH m AS ({INGEST_MARKET_SNAPSHOTS_SQL}), r AS (
  SELECT *, row_number() OVER (PARTITION BY atleta_id ORDER BY fetched_at DESC, snapshot_id DESC, position DESC) AS k
  FROM m WHERE atleta_id IS NOT NULL
)
SELECT atleta_id, snapshot_id, fetched_at, rodada_id, apelido, clube_id, posicao_id, status_id,
       pontos_num, media_num, variacao_num, preco_num, jogos_num
FROM r WHERE k = 1"""

MARKET_PRICE_MOVES_SQL = f"""WITH m AS ({INGEST_MARKET_SNAPSHOTS_SQL}), f AS (
  SELECT *, row_number() OVER (PARTITION BY atleta_id, snapshot_id ORDER BY position) AS k
  FROM m WHERE atleta_id IS NOT NULL
), p AS (
  SELECT atleta_id, snapshot_id, fetched_at, preco_num,
         lag(preco_num) OVER (PARTITION BY atleta_id ORDER BY fetched_at, snapshot_id) AS prev_preco_num
  FROM f WHERE k = 1
)
SELECT *, preco_num - prev_preco_num AS delta FROM p"""

MARKET_DUPLICATE_SNAPSHOTS_SQL = f"""WITH v AS (SELECT * FROM market_snapshots WHERE {_REASON} IS NULL)
SELECT s.snapshot_id, s.fetched_at, min(t.snapshot_id) AS first_snapshot_id
FROM v s JOIN v t ON s.body = t.body AND t.snapshot_id < s.snapshot_id
GROUP BY s.snapshot_id, s.fetched_at"""

MARKET_HISTORY_JOIN_SQL = f"""WITH {curated_ctes()},
state AS ({MARKET_LATEST_STATE_SQL}),
hist AS (
  SELECT atleta_id, count(*) AS hist_rows, avg(pontos_num) AS hist_points, avg(benefit_ratio) AS hist_ratio
  FROM curated WHERE atleta_id IS NOT NULL GROUP BY atleta_id
)
SELECT s.atleta_id, s.apelido, s.preco_num, h.hist_rows, h.hist_points, h.hist_ratio,
       h.hist_points / nullif(s.preco_num, 0) AS value_now
FROM state s JOIN hist h ON h.atleta_id = s.atleta_id"""
