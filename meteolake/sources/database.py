"""JDBC database access. Executors read and write rows; only SQL statements run from the driver."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from itertools import pairwise

from py4j.java_gateway import JavaObject, is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

POSTGRESQL_DRIVER = "org.postgresql.Driver"
EMBEDDED_DRIVER = "org.apache.derby.jdbc.EmbeddedDriver"

_EMBEDDED_URL = "jdbc:derby:memory:meteolake;create=true"
# Disable the log file and enlarge the cache: even in memory, Derby copies every evicted page.
_EMBEDDED_PROPERTIES = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "16000",
}
_JDBC_CONF_PREFIX = "spark.meteolake.jdbc"
_JDBC_BATCH_SIZE = 10_000
# SQLSTATE codes for a missing table in PostgreSQL, and a missing table or schema in Derby.
_UNKNOWN_OBJECT_STATES = ("42P01", "42X05", "42Y07")
# SQLSTATE codes for a deadlock rollback in PostgreSQL and Derby.
_DEADLOCK_STATES = ("40P01", "40001")
_MAX_DEADLOCK_ATTEMPTS = 3

# Derby deadlocks on its catalog when several threads drop tables concurrently.
_embedded_db_lock = threading.Lock()


class Transaction:
    """Executes SQL statements within a single atomic transaction."""

    def __init__(self, connection: JavaObject) -> None:
        self._connection = connection

    def _prepare(self, sql: str, parameters: tuple[object, ...]) -> JavaObject:
        statement = self._connection.prepareStatement(sql)
        for index, value in enumerate(parameters, start=1):
            statement.setObject(index, value)
        return statement

    def execute(self, sql: str, *parameters: object) -> int:
        """Execute a statement and return the number of affected rows."""
        return self._prepare(sql, parameters).executeLargeUpdate()

    def first_row(self, sql: str, *parameters: object) -> list[str | None]:
        """Return the first row of a query as strings, or an empty list if there are no rows."""
        result_set = self._prepare(sql, parameters).executeQuery()
        try:
            column_count = (
                result_set.getMetaData().getColumnCount() if result_set.next() else 0
            )
            return [result_set.getString(index + 1) for index in range(column_count)]
        finally:
            result_set.close()


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits concurrent read or write tasks."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str = POSTGRESQL_DRIVER
    connections: int = 8

    @classmethod
    def embedded(cls, spark: SparkSession) -> Database:
        """Return an in-memory database using Spark's bundled Derby, local to this process."""
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"executors cannot reach an embedded database; set {_JDBC_CONF_PREFIX}.url"
            )
        properties = getattr(spark._jvm, "java.lang.System").getProperties()
        for name, value in _EMBEDDED_PROPERTIES.items():
            properties.putIfAbsent(name, value)
        return cls(_EMBEDDED_URL, driver=EMBEDDED_DRIVER, connections=4)

    @classmethod
    def of_session(cls, spark: SparkSession) -> Database:
        """Return the database configured by ``spark.meteolake.jdbc.*``, or the embedded one."""
        url = spark.conf.get(f"{_JDBC_CONF_PREFIX}.url", None)
        if not url:
            return cls.embedded(spark)
        return cls(
            url,
            spark.conf.get(f"{_JDBC_CONF_PREFIX}.user", None),
            spark.conf.get(f"{_JDBC_CONF_PREFIX}.password", None),
            spark.conf.get(f"{_JDBC_CONF_PREFIX}.driver", POSTGRESQL_DRIVER),
            int(
                spark.conf.get(f"{_JDBC_CONF_PREFIX}.connections", str(cls.connections))
            ),
        )

    @property
    def is_derby(self) -> bool:
        """Whether this is a Derby database, which has its own string handling rules."""
        return self.url.startswith("jdbc:derby:")

    def _credentials(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value is not None}

    def _options(self, table: str) -> dict[str, str]:
        return {
            "url": self.url,
            "driver": self.driver,
            "dbtable": table,
            "numPartitions": str(self.connections),
            **self._credentials(),
        }

    @contextmanager
    def transaction(self, spark: SparkSession) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits and rolls back if it raises."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for name, value in self._credentials().items():
            properties.setProperty(name, value)
        connection = getattr(spark._jvm, self.driver)().connect(self.url, properties)
        if connection is None:
            raise ValueError(f"{self.driver} does not accept the database URL")
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def execute(self, spark: SparkSession, *statements: str) -> None:
        """Execute statements in one transaction, retrying on deadlock."""
        lock = _embedded_db_lock if self.url == _EMBEDDED_URL else nullcontext()
        for attempts_left in reversed(range(_MAX_DEADLOCK_ATTEMPTS)):
            try:
                with lock, self.transaction(spark) as transaction:
                    for statement in statements:
                        transaction.execute(statement)
                return
            except Py4JJavaError as error:
                cause = error.java_exception
                is_sql_error = is_instance_of(
                    spark.sparkContext._gateway, cause, "java.sql.SQLException"
                )
                if not (
                    attempts_left
                    and is_sql_error
                    and cause.getSQLState() in _DEADLOCK_STATES
                ):
                    raise

    def first_row(
        self, spark: SparkSession, sql: str, *parameters: object
    ) -> list[str | None]:
        """Return the first row of a query as strings, or an empty list if there are no rows."""
        with self.transaction(spark) as transaction:
            return transaction.first_row(sql, *parameters)

    def has_table(self, spark: SparkSession, table: str) -> bool:
        """Return whether ``table`` exists. Any other read error is propagated."""
        try:
            self.first_row(spark, f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() in _UNKNOWN_OBJECT_STATES:
                return False
            raise
        return True

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows, matching columns by name. Task retries can insert duplicates."""
        if self.url == _EMBEDDED_URL:
            # Derby keeps every row lock in memory; serializing tasks on a table lock is faster.
            self.execute(
                df.sparkSession,
                "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')",
                f"ALTER TABLE {table} LOCKSIZE TABLE",
            )
        writer = df.write.format("jdbc").options(**self._options(table))
        writer.option("batchsize", _JDBC_BATCH_SIZE).mode("append").save()

    def _equal_ranges(self, spark: SparkSession, table: str, column: str) -> list[str]:
        """Build partition predicates from an indexed column's quantiles; the first covers nulls."""
        count_sql = f"SELECT COUNT(*), COUNT(*) - COUNT({column}) FROM {table}"
        row_count, null_count = map(int, self.first_row(spark, count_sql))
        sort_sql = (
            f"SELECT {column} FROM {table} WHERE {column} IS NOT NULL ORDER BY {column}"
        )
        bounds = []
        for partition_index in range(1, self.connections):
            offset = max(
                0, row_count * partition_index // self.connections - null_count
            )
            bounds += self.first_row(
                spark, f"{sort_sql} OFFSET {offset} ROWS FETCH NEXT ROW ONLY"
            )
        if not bounds:
            return ["1 = 1"]
        ranges = pairwise(dict.fromkeys(bounds))
        return [
            f"{column} < '{bounds[0]}' OR {column} IS NULL",
            *(f"{column} >= '{low}' AND {column} < '{high}'" for low, high in ranges),
            f"{column} >= '{bounds[-1]}'",
        ]

    def read(self, spark: SparkSession, table: str, partition_column: str) -> DataFrame:
        """Read a table in parallel, split into evenly sized ranges of ``partition_column``."""
        options = {"driver": self.driver, "fetchsize": str(_JDBC_BATCH_SIZE)}
        predicates = self._equal_ranges(spark, table, f'"{partition_column}"')
        return spark.read.jdbc(
            self.url,
            table,
            predicates=predicates,
            properties=options | self._credentials(),
        )
