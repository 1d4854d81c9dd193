import datetime
import math


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def sql_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)
