"""Reference SQL building blocks (DuckDB dialect).

Several jobs carry an independent SQL statement of what they compute, over
the till tables registered as views under their own names.  Tests run the
statement in DuckDB and compare it with the Spark result.  DuckDB divides
decimals through doubles, so money is computed here in integer units:
``A = amount * 10^4``, ``Q = quantity * 10^3``, ``R = rate * 10^4`` and
``half_up(n, d)`` rounds ``n / d`` to an integer, halves away from zero.
"""

from __future__ import annotations


def half_up(n: str, d: str) -> str:
    """Integer ``n / d`` rounded half away from zero (null when ``d`` is 0)."""
    return (
        f"(sign({n}) * sign({d}) * ((2 * abs({n}) + abs({d})) // nullif(2 * abs({d}), 0)))"
    )


def _units(col: str, scale: int) -> str:
    return f"CAST(({col}) * {10 ** scale} AS HUGEINT)"


def cents(expr: str) -> str:
    """Integer cents as ``DECIMAL(20,2)``."""
    return f"CAST(CAST({expr} AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(20,2))"


def unit_price(amount: str = "mtt_total", qty: str = "quantite") -> str:
    return cents(half_up(f"10 * {_units(amount, 4)}", _units(qty, 3)))


def gross(amount: str = "mtt_total") -> str:
    return cents(half_up(_units(amount, 4), "100"))


def net(amount: str = "mtt_total", rate: str = "10") -> str:
    return cents(half_up(f"10000 * {_units(amount, 4)}", f"(1000000 + {_units(rate, 4)})"))


def vat(amount: str = "mtt_total", rate: str = "10") -> str:
    return cents(half_up(f"{_units(amount, 4)} * {_units(rate, 4)}", f"(100 * (1000000 + {_units(rate, 4)}))"))


def fraction(ts: str) -> str:
    return (
        f"(CASE WHEN microsecond({ts}) % 1000000 <> 0 THEN '.' || "
        f"lpad(CAST(microsecond({ts}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END)"
    )


def time_of_day(ts: str) -> str:
    return f"(strftime({ts}, '%-H:%M:%S') || {fraction(ts)})"


def timestamp_text(ts: str) -> str:
    return f"(strftime({ts}, '%Y-%m-%d %H:%M:%S') || {fraction(ts)})"


def csv_field(expr: str) -> str:
    s = f"CAST({expr} AS VARCHAR)"
    return (
        f"(CASE WHEN {s} IS NULL THEN '' WHEN regexp_matches({s}, '[,\"\\r\\n]') "
        f"THEN '\"' || replace({s}, '\"', '\"\"') || '\"' ELSE {s} END)"
    )


ACTIVE_TICKET = "(t.is_annule IS NULL OR t.is_annule = 0)"
ACTIVE_LINE = "(l.is_annule IS NULL OR l.is_annule = 0)"
NONZERO = "(l.mtt_total IS NOT NULL AND l.mtt_total <> 0)"

ORDER_BY = (
    "sale_time NULLS FIRST, ticket_id NULLS FIRST, idx_element NULLS FIRST, "
    "article_id NULLS FIRST, libelle NULLS FIRST, quantite NULLS FIRST, mtt_total NULLS FIRST"
)

EXPORT_HEADER_SQL = (
    "'ART_ID,VTE_DATE_HEURE,VTE_HEURE,ART_LIBELLE,VTE_QUANTITE,VTE_PRIX_DE_VENTE,"
    "TOTAL_TTC,TOTAL_HT,TOTAL_TVA,VTE_ORDRE,USR_NOM' || chr(13) || chr(10)"
)


def sale_lines(
    date_col: str = "date_creation", rate: str = "10", per_store: bool = False, require_time: bool = True
) -> str:
    """CTE body of exportable lines with cashier name and VAT rate.

    Columns: device_id, ticket_id, idx_element, article_id, libelle, quantite,
    mtt_total, user_id, sale_time, business_date, vat_rate, usr_nom.
    """
    if per_store:
        time_expr = (
            "CASE WHEN s.date_col = 'date_update' THEN t.date_update ELSE t.date_creation END"
        )
        rate_expr = "CAST(coalesce(s.vat_rate, 10) AS DECIMAL(7,4))"
        store_join = "LEFT JOIN stores s ON s.device_id = t.device_id"
    else:
        time_expr = f"t.{date_col}"
        rate_expr = f"CAST({rate} AS DECIMAL(7,4))"
        store_join = ""
    return f"""
    SELECT l.device_id, l.mvm_caisse_id AS ticket_id, l.idx_element, l.article_id,
           l.libelle, l.quantite, l.mtt_total, t.user_id,
           {time_expr} AS sale_time, CAST({time_expr} AS DATE) AS business_date,
           {rate_expr} AS vat_rate, c.login AS usr_nom
    FROM ticket_lines l
    JOIN tickets t ON t.device_id = l.device_id AND t.id = l.mvm_caisse_id
    {store_join}
    LEFT JOIN cashiers c ON c.device_id = t.device_id AND c.id = t.user_id
    WHERE {ACTIVE_TICKET} AND {ACTIVE_LINE} AND {NONZERO} {f"AND {time_expr} IS NOT NULL" if require_time else ""}
    """


def export_select(prefix: str = "") -> str:
    """The eleven export columns of a ``sale_lines`` CTE row."""
    return f"""
    {prefix}article_id AS ART_ID, sale_time AS VTE_DATE_HEURE,
    {time_of_day('sale_time')} AS VTE_HEURE, libelle AS ART_LIBELLE,
    quantite AS VTE_QUANTITE, {unit_price()} AS VTE_PRIX_DE_VENTE,
    {gross()} AS TOTAL_TTC, {net(rate='vat_rate')} AS TOTAL_HT,
    {vat(rate='vat_rate')} AS TOTAL_TVA, ticket_id AS VTE_ORDRE, usr_nom AS USR_NOM
    """


def csv_line() -> str:
    fields = [
        "article_id",
        timestamp_text("sale_time"),
        time_of_day("sale_time"),
        "libelle",
        "quantite",
        unit_price(),
        gross(),
        net(rate="vat_rate"),
        vat(rate="vat_rate"),
        "ticket_id",
        "usr_nom",
    ]
    return " || ',' || ".join(csv_field(f) for f in fields)


def csv_text_agg() -> str:
    """Aggregate of a store-day's lines into CSV text, header first."""
    return (
        f"{EXPORT_HEADER_SQL} || coalesce(string_agg({csv_line()} || chr(13) || chr(10), '' "
        f"ORDER BY {ORDER_BY}), '')"
    )
