"""DuckDB SQL stating what the mart's queries return, used to test the Spark jobs.

Each query's SQL is its own file in ``sql/``.  A file may start with a
``-- needs: a, b`` line naming other files whose results it reads; those are
placed before it as common table expressions, dependencies first.  Source
tables are read under their own names (``raw_orders``, ``customer_extracts``…).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql_text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    for line in text.splitlines():
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def sql_body(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """The complete SQL of ``name`` with every table it needs defined in a WITH clause."""
    order: list[str] = []

    def visit(n: str, stack: tuple = ()) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"circular SQL dependency at {n}")
        for dep in _needs(sql_text(n)):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name)
    deps = order[:-1]
    final = sql_body(sql_text(name))
    if not deps:
        return final
    ctes = ",\n".join(f"{d} AS (\n{sql_body(sql_text(d))}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{final}\n)"
