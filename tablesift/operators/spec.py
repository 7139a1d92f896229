"""Which columns an audit looks at, and how it treats each one."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from tablesift.functions.lexical import lexical_kind
from tablesift.functions.numbers import is_float_type, is_missing


def is_cell_type(dtype: DataType) -> bool:
    """A spreadsheet-cell struct: ``struct<kind:string, text:string>``."""
    if not isinstance(dtype, StructType):
        return False
    names = {f.name: f.dataType for f in dtype.fields}
    return (isinstance(names.get("kind"), StringType)
            and isinstance(names.get("text"), StringType))


def named(name: str) -> Column:
    """The column of exactly this name, which may hold dots."""
    return F.col("`" + name.replace("`", "``") + "`")


@dataclass(frozen=True)
class AuditSpec:
    """The audited data columns of a table, in schema order.

    ``columns`` fixes each column's ordinal (its 0-based place).  Numeric
    columns get quartiles, outliers and histograms; text columns and the text
    of ``str`` cells get the white-space check; cell columns carry a per-cell
    kind and get the mixed-type check.
    """

    columns: tuple[str, ...]
    types: tuple[DataType, ...]
    lexical: tuple[str, ...] = ()

    @classmethod
    def from_schema(cls, schema: StructType,
                    columns: list[str] | tuple[str, ...] | None = None,
                    lexical: bool | list[str] | tuple[str, ...] = False
                    ) -> "AuditSpec":
        """Audit ``columns`` (all by default) of a schema.

        ``lexical`` (True for every text column, or a list of names) makes
        the mixed-type check classify text values by the type they spell -
        int, float, bool or str - as for uploaded CSV files; a column of
        only ints and floats is not mixed.
        """
        fields = {f.name: f.dataType for f in schema.fields}
        names = tuple(columns) if columns is not None else tuple(fields)
        missing = [c for c in names if c not in fields]
        if missing:
            raise ValueError(f"unknown columns: {missing}")
        if lexical is True:
            lex = tuple(c for c in names if isinstance(fields[c], StringType))
        else:
            lex = tuple(lexical or ())
        return cls(names, tuple(fields[c] for c in names), lex)

    def dtype(self, name: str) -> DataType:
        return self.types[self.columns.index(name)]

    def ordinal(self, name: str) -> int:
        return self.columns.index(name)

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(c for c, t in zip(self.columns, self.types)
                     if isinstance(t, NumericType))

    @property
    def text(self) -> tuple[str, ...]:
        return tuple(c for c, t in zip(self.columns, self.types)
                     if isinstance(t, StringType))

    @property
    def cells(self) -> tuple[str, ...]:
        return tuple(c for c, t in zip(self.columns, self.types)
                     if is_cell_type(t))

    @property
    def kinded(self) -> tuple[str, ...]:
        """Columns whose values carry a kind: cell columns and lexical text."""
        return tuple(c for c in self.columns if c in self.cells or c in self.lexical)

    def kind_of(self, name: str) -> Column:
        """A value's kind: a cell's stored kind, or the type a text spells."""
        if name in self.cells:
            return named(name)["kind"]
        return lexical_kind(named(name))

    @property
    def padded_checked(self) -> tuple[str, ...]:
        """Columns whose text is checked for padding, in schema order."""
        return tuple(c for c in self.columns if c in self.text or c in self.cells)

    def missing(self, name: str) -> Column:
        return is_missing(named(name), self.dtype(name))

    def value(self, name: str) -> Column:
        """The column with NaN read as null."""
        col = named(name)
        if is_float_type(self.dtype(name)):
            return F.when(~F.isnan(col), col)
        return col

    def numeric_value(self, name: str) -> Column:
        """A numeric column as double, NaN read as null."""
        return self.value(name).cast("double")

    def text_of(self, name: str) -> Column:
        """The text checked for padding: the string, or a ``str`` cell's text."""
        col = named(name)
        if name in self.cells:
            return F.when(col["kind"] == "str", col["text"])
        return col

    def dtype_name(self, name: str) -> str:
        """Spark's type name; both timestamp types are reported as timestamp."""
        dtype = self.dtype(name)
        if isinstance(dtype, (TimestampType, TimestampNTZType)):
            return "timestamp"
        return dtype.simpleString()
