"""Table sinks: keyed merges into a database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def _execute(spark, url: str, statements: list[str], tolerate: tuple[str, ...] = ()) -> None:
    """Run statements on one connection from the Spark driver (no data moves)."""
    jvm = spark.sparkContext._jvm
    conn = jvm.java.sql.DriverManager.getConnection(url)
    try:
        for sql in statements:
            st = conn.createStatement()
            try:
                st.execute(sql)
            except Exception as err:
                if not any(t in str(err) for t in tolerate):
                    raise
            finally:
                st.close()
    finally:
        conn.close()


def _newer(order: list[str], q: dict[str, str]) -> str:
    """SQL test that the incoming row ``s`` sorts after the stored row ``t`` on ``order``."""
    terms = []
    for i, c in enumerate(order):
        same = [f"s.{q[o]} = t.{q[o]}" for o in order[:i]]
        terms.append("(" + " AND ".join(same + [f"s.{q[c]} > t.{q[c]}"]) + ")")
    return "(" + " OR ".join(terms) + ")"


def jdbc_merge_latest(rows: DataFrame, url: str, table: str, key: str, order: str | list[str]) -> None:
    """Upsert ``rows`` (one per key) into ``table``: insert new keys, and update a key
    only when the incoming row is newer, comparing the ``order`` columns in turn
    (they must not be null). Replaying the same rows changes nothing.

    Rows go to a staging table in parallel over JDBC; one MERGE statement then runs
    inside the database."""
    spark = rows.sparkSession
    staging = f"{table}_STAGE"
    text_cols = ", ".join(f"{c} {_text_type(c, key)}" for c, t in rows.dtypes if t == "string")
    writer = rows.write.mode("overwrite")
    if text_cols:
        writer = writer.option("createTableColumnTypes", text_cols)
    writer.jdbc(url, staging)
    order = [order] if isinstance(order, str) else list(order)
    q = {c: f'"{c}"' for c in rows.columns}
    ddl = ", ".join(f"{q[c]} {_text_type(c, key) if t == 'string' else _sql_type(t)}" + (" NOT NULL" if c == key else "") for c, t in rows.dtypes)
    sets = ", ".join(f"{q[c]} = s.{q[c]}" for c in rows.columns if c != key)
    _execute(spark, url, [f"CREATE TABLE {table} ({ddl}, PRIMARY KEY ({q[key]}))"], tolerate=("already exists",))
    _execute(spark, url, [
        f"MERGE INTO {table} t USING {staging} s ON t.{q[key]} = s.{q[key]} "
        f"WHEN MATCHED AND {_newer(order, q)} THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(q.values())}) VALUES ({', '.join('s.' + v for v in q.values())})"])


def _text_type(column: str, key: str) -> str:
    """Keys need a type that can be indexed; other texts may have any length that one holds."""
    return "VARCHAR(1024)" if column == key else "VARCHAR(32672)"


def _sql_type(spark_type: str) -> str:
    return {"bigint": "BIGINT", "double": "DOUBLE", "int": "INTEGER",
            "timestamp": "TIMESTAMP", "boolean": "BOOLEAN"}.get(spark_type, "VARCHAR(1024)")
