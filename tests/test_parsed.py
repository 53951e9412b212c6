"""Test table and column lineage parsed from SQL against hand-computed expected results."""

import random

import pytest

from lakedeps.queries import columns, quality
from tests.comparison import collect_sorted
from tests.odd_lake import make_df, schema, struct

# Maps SQL text to (tables read, tables written).
TABLE_CASES = {
    "select * from bronze.a, bronze.b x,bronze.c as y where a, b": (
        "bronze.a bronze.b bronze.c",
        "",
    ),
    'select 1 from "Bronze"."A" join `silver`.`my b` using (k, l) natural join [gold].[c]': (
        "bronze.a gold.c silver.my b",
        "",
    ),
    "select *from lake.silver.a join silver. b join erp.dbo.c join ${env}.d": (
        "${env}.d erp.dbo.c silver.a silver.b",
        "",
    ),
    "select 'it''s from gold.x', 'lot #7 -- /*', 'a\\'b' from bronze.a": (
        "bronze.a",
        "",
    ),
    "/* a /* b */ from gold.x */ select 1 -- from gold.y\n# from gold.z\nfrom/**/bronze.a /* from gold.w": (
        "bronze.a",
        "",
    ),
    "select extract(year from a.d), trim(both 'x' from (a.e)) from erp.t a where a.x is distinct from a.y": (
        "erp.t",
        "",
    ),
    "with c as (select 1 from silver.s), d (k) as (select * from c) select * from d join e": (
        "e silver.s",
        "",
    ),
    "with orders as (select * from orders) select * from orders; select * from c": (
        "c orders",
        "",
    ),
    "with recursive r as (select 1 from gold.a union all select n from r) select * from r": (
        "gold.a",
        "",
    ),
    "select (select max(x) from gold.a) from (select 1 from (gold.b)) t where exists (select 1 from gold.c)": (
        "gold.a gold.b gold.c",
        "",
    ),
    "select 1 from ((gold.a join gold.b on f(x, y)) join gold.c), (values (1), (2)) v(k), range(3)": (
        "gold.a gold.b gold.c",
        "",
    ),
    "(select 1 from gold.a) union all (select 2 from gold.b) except select * from;": (
        "gold.a gold.b",
        "",
    ),
    "select k from gold.a lateral view explode(m) e as k, v order by k, v": (
        "gold.a",
        "",
    ),
    "drop table if exists gold.old; create or replace temporary view gold.v as select 1 from silver.s": (
        "silver.s",
        "gold.v",
    ),
    "create table if not exists gold.t (a int) using parquet; insert into gold.u (a) values (1)": (
        "",
        "gold.t gold.u",
    ),
    "insert overwrite table `gold`.`t` partition (d = 1) select * from silver.s": (
        "silver.s",
        "gold.t",
    ),
    "merge into gold.t t using silver.s s on t.k = s.k when matched then update set a = 1, b = 2": (
        "silver.s",
        "gold.t",
    ),
    "delete from gold.t where k in (select k from silver.s); update gold.u set a = 1 from silver.r": (
        "silver.r silver.s",
        "gold.t gold.u",
    ),
    "select a into #t from silver.s; create table gold.t like gold.u": (
        "gold.u silver.s",
        "gold.t",
    ),
    "from silver.s a insert into gold.t select a.x where a.y > 0 insert overwrite table gold.u select a.y": (
        "silver.s",
        "gold.t gold.u",
    ),
    "create view gold.t as select 1 from silver.a\r\n GO \r\ncreate view gold.u as select go from silver.b\ngo 2": (
        "silver.a silver.b",
        "gold.t gold.u",
    ),
    "insert into gold.t select 1 from silver.a update gold.u set x = 1 delete from gold.v": (
        "silver.a",
        "gold.t gold.u gold.v",
    ),
    "/* it's " * 10
    + "*/ from gold.ghost " * 9
    + "*/ select '/*' from silver.a /* */": ("silver.a", ""),
    "create or replace secure local temporary recursive view gold.v as select 1": (
        "",
        "gold.v",
    ),
    "update t set qty = c.n from silver.b t join silver.c c on 1 = 1; delete d from gold.d as d": (
        "gold.d silver.b silver.c",
        "gold.d silver.b",
    ),
    "merge into gold.t with (holdlock) as t using silver.s on 1 = 1 when matched then delete": (
        "silver.s",
        "gold.t",
    ),
    "select 'C:\\' from silver.a where p = 'x'": ("silver.a", ""),
    "select 'C:\\' from silver.a -- isn't closed": ("silver.a", ""),
    "select 1 from " + "(" * 50 + "silver.a" + ")" * 50: ("silver.a", ""),
    "create temp view tmp as select 1 from silver.a; insert into gold.t select * from tmp": (
        "silver.a",
        "gold.t",
    ),
    "update gold.t t left join silver.b b on t.k = b.k set t.n = b.n; alter view gold.v as select 1": (
        "silver.b",
        "gold.t gold.v",
    ),
    "cache table t as select 1 from silver.a (nolock); insert overwrite directory '/x' select * from t": (
        "silver.a",
        "",
    ),
    "insert into gold.t table silver.a union table silver.b": (
        "silver.a silver.b",
        "gold.t",
    ),
    "copy into gold.t from '/in'; load data inpath '/in' into table gold.u": (
        "",
        "gold.t gold.u",
    ),
    "select 1 from silver.a straight_join silver.b partition (p) b, silver.c": (
        "silver.a silver.b silver.c",
        "",
    ),
    "revoke select on silver.a from bob; show tables from gold": ("", ""),
    "create temp view tmp as select 1; drop view tmp; select * from tmp": ("tmp", ""),
    "alter table gold.new rename to gold.t; rename table gold.u to gold.v; alter table gold.w rename column a to b": (
        "gold.new gold.u",
        "gold.t gold.v",
    ),
    "insert into IDENTIFIER('gold.t') select 1 from identifier( 'Silver.A' ) -- join identifier('gold.x')": (
        "silver.a",
        "gold.t",
    ),
    "select 'known as'from silver.a where p like' x'": ("silver.a", ""),
    "select ')', (1 from gold.a where x = 1))": ("", ""),
    "": ("", ""),
    None: ("", ""),
}

LISTING = [
    (
        "silver",
        "a",
        False,
        schema("id", "Price", "unit (eur)", "x.y", ("ship", struct("city", "zip"))),
    ),
    ("silver", "b", False, schema("id", "qty")),
    ("silver", "c", False, schema("k", "day", "arr", "email")),
    ("silver", "broken", False, "{"),
    ("gold", "pos", False, schema("x", "y")),
]

# Maps SQL text to the lineage of its output columns: "=" marks a direct copy, "<" an expression,
# "~" one of several candidate sources, and "?" a source not confirmed by the catalog.
COLUMN_CASES = {
    "select a.id, price cost, qty as n from silver.a a join silver.b on a.id = b.id": "cost=a.price id=a.id n=b.qty",
    "select round(x.price * y.qty, 2) as total from silver.a x, silver.b y where x.id > 0": "total<a.price total<b.qty",
    "select count(*) as n, 'id' as label, 1 + 1": "_c2:constant label:constant n:constant",
    "select cast(id as string) as s, extract(year from qty) y, case when id is null then 0 end from silver.b": (
        "_c2<b.id s<b.id y<b.qty"
    ),
    "select sum(qty) over (partition by id order by id desc) as running from silver.b": "running<b.id running<b.qty",
    "select `unit (eur)`, t.`x.y`, t.ship.city, ship.zip as z from silver.a t": (
        "city<a.ship unit (eur)=a.unit (eur) x.y=a.x.y z<a.ship"
    ),
    "select distinct * from silver.b": "id=b.id qty=b.qty",
    "select b.*, a.price from silver.a a join silver.b b": "id=b.id price=a.price qty=b.qty",
    "select * except (id) from (select * from silver.b)": "qty=b.qty",
    "with c as (select *, qty * 2 as twice from silver.b), d as (select twice t, id from c) select t, d.id from d": (
        "id=b.id t<b.qty"
    ),
    "with c (k, n) as (select id, qty from silver.b) select * from c": "k=b.id n=b.qty",
    "select id as k from silver.a union all select qty from silver.b": "k=a.id k=b.qty",
    "insert into gold.t (k, n) select id, qty + 1 from silver.b": "k=b.id n<b.qty",
    "create table gold.t as (select id from silver.b)": "id=b.id",
    "select id, (select max(qty) from silver.b) as most from silver.a": "id=a.id most<b.qty",
    "merge into gold.t t using silver.b s on t.id = s.id when matched then update set t.n = s.qty, m = id + 1": (
        "m<b.id n=b.qty"
    ),
    "merge into gold.t using silver.b on 1 = 1 when not matched then insert *": "id=b.id qty=b.qty",
    "merge into gold.t using silver.b s on 1 = 1 when not matched then insert (k, n) values (s.id, nvl(qty, 0))": (
        "k=b.id n<b.qty"
    ),
    "select (select max(qty) + a.price from silver.b b where b.id = a.id) as most from silver.a a": (
        "most<a.price most<b.qty"
    ),
    "merge into silver.a t using silver.b s on t.id = s.id when matched then update set price = t.price + s.qty": (
        "price<a.price price<b.qty"
    ),
    'select silver.b.id, "X".price from gold.b join silver.b join silver.a `x`': "id=b.id price=a.price",
    "select id + 1, id k from silver.a union select * from silver.b union select qty, 1 from silver.b": (
        "_c0<a.id _c0<b.id _c0<b.qty k<a.id k<b.qty"
    ),
    "select * from silver.b union all select k, email from silver.c": "id=b.id id=c.k qty=b.qty qty=c.email",
    "insert into gold.t (p, q) select * from silver.b": "p=b.id q=b.qty",
    "insert into gold.t (p, q, r) select *, 1 from silver.u": "p=u.*? q=u.*? r:constant",
    "insert into gold.pos select qty, id from silver.b": "x=b.qty y=b.id",
    "insert into gold.pos partition (x = 1) select qty from silver.b": "y=b.qty",
    "insert into gold.pos by name select qty y, id x from silver.b": "x=b.id y=b.qty",
    "from silver.b insert into gold.t select id where qty > 0 insert into gold.u select qty": "id=b.id qty=b.qty",
    "insert into gold.pos select qty from silver.b": "x=b.qty",
    "(select id from silver.a) union (select k from silver.c) order by 1": "id=a.id id=c.k",
    "select id from (select id, qty from silver.b union all by name select qty, id from silver.b)": "id=b.id",
    "select * from silver.b left anti join silver.c on id = k": "id=b.id qty=b.qty",
    "select top 10 percent twice = qty * 2, id = 1, from silver.b with (nolock)": "_c1<b.id twice<b.qty",
    "select k::double precision a, k + interval '1 day' b, .5 c, $1 d, ${e} e, k as end from silver.c": (
        "a<c.k b<c.k c:constant d:constant e:constant end=c.k"
    ),
    "select posexplode(t.arr) as (p, v) from silver.c version as of 3 t": "p<c.arr v<c.arr",
    "select id from silver.b select price from silver.a": "id=b.id price=a.price",
    "select n from (select id, qty from silver.b) v (k, n)": "n=b.qty",
    (
        "select p.v as l, q.v as r from (with c as (select qty v from silver.b) select * from c) p, "
        "(with c as (select email v from silver.c) select * from c) q"
    ): "l=b.qty r=c.email",
    "with c as (select id v from silver.b) select * from (with c as (select v + 1 w from c) select * from c)": "w<b.id",
    (
        "create temp view tmp as select qty v from silver.b; create table gold.t as select v l from tmp; "
        "create or replace temp view tmp as select email v from silver.c; create table gold.u as select v r from tmp"
    ): "l=b.qty r=c.email",
    "create table #t (v decimal(9, 2), w int); insert into #t select * from silver.b; select w from #t": "w=b.qty",
    "select dateadd(day, 1, k) a, convert(varchar(max), k) b, k at time zone 'UTC' c, k div 2 d from silver.c": (
        "a<c.k b<c.k c<c.k d<c.k"
    ),
    "select datediff(day, k) a, date_diff(k, k, day) b, time '1:00' c, @v + :p d, arr[0].x e from silver.c": (
        "a<c.day a<c.k b<c.k c:constant d:constant e<c.arr"
    ),
    "select transform(arr, x -> x + k) a, day + aggregate(arr, 0, (day, email) -> day + email) b from silver.c": (
        "a<c.arr a<c.k b<c.arr b<c.day"
    ),
    "select struct(id as a, qty as b) s, qty * 2 as twice, twice + id as more from silver.b": (
        "more<b.id more<b.qty s<b.id s<b.qty twice<b.qty"
    ),
    "select * from silver.b join (select id, price from silver.a) using (id)": (
        "id=a.id id=b.id price=a.price qty=b.qty"
    ),
    "select * from silver.b pivot (sum(qty) for id in (1, 2))": "*:unresolved",
    "select k, one from silver.c pivot (max(email) for day in (1 as one))": "k=c.k one:unresolved",
    "select k, v, n from silver.c cross join unnest(arr) t (v) cross join range(3)": "k=c.k n:unresolved v<c.arr",
    "select * except (day, arr, email) from silver.c lateral view explode(arr) e as v": "k=c.k v<c.arr",
    "merge into gold.t using silver.b on 1 = 1 when not matched then insert (n, k) values (nvl(qty, 0), id)": (
        "k=b.id n<b.qty"
    ),
    "select t.price, t.qty from silver.a t, silver.b t": "price=a.price qty=b.qty",
    "select id, e.k, w from silver.a a lateral view explode(a.ship) e as k, v lateral view f(v, price) as w": (
        "id=a.id k<a.ship w<a.price w<a.ship"
    ),
    "select id as 'Order No', qty * 2 AS 'from' from silver.b": "from<b.qty order no=b.id",
    "select s.nextval as k, erp.s.currval + id as n from silver.b": "k:constant n<b.id",
    "select level as depth, connect_by_root id as root from silver.b connect by prior id = qty": (
        "depth:constant root=b.id"
    ),
    "select level, prior p from silver.u": "level=u.level? p=u.prior?",
    "alter table silver.b rename to gold.t": "id=b.id qty=b.qty",
    "select null as n, current_date d from silver.b": "d:constant n:constant",
    "with recursive r as (select id from silver.b union all select id + 1 from r) select id from r": "id<b.id",
    "select u.k, n, id, b.lost from silver.u join silver.b": "id=b.id k=u.k? lost=b.lost? n=u.n?",
    "select n from silver.u join silver.v": "n~u.n? n~v.n?",
    "select gone, z.id from silver.a join silver.b": "gone:unresolved id:unresolved",
    "update silver.b set qty = id, id = qty where qty is null": "id=b.qty qty=b.id",
    "update gold.pos set (x, y) = (select id, qty from silver.b where id = x)": "x<b.id y<b.qty",
    "update gold.pos p set (p.x, y) = (b.id, nvl(b.qty, 1)) from silver.b b": "x=b.id y<b.qty",
    "insert into gold.pos values (1, 2)": "x:constant y:constant",
    "insert into gold.pos (y, x) values (1, 2), ((select max(qty) from silver.b), null)": "x:constant y<b.qty",
    "merge into gold.pos using silver.b s on 1 = 1 when not matched then insert values (s.qty, id)": "x=b.qty y=b.id",
    "select k, v from (values (1, 2)) t (k, v)": "k:constant v:constant",
    "insert into gold.pos table silver.b": "x=b.id y=b.qty",
    "select t.* from silver.c, silver.b as t (qty, id)": "id=b.qty qty=b.id",
    "select * from silver.b t (p)": "p=b.id qty=b.qty",
    "select p, z from silver.u t (p)": "p=u.*? z=u.z?",
    "with c as (select id, qty from silver.b) select q from c t (p, q)": "q=b.qty",
    "select b.id, k from silver.b b (readuncommitted), silver.c option (recompile)": "id=b.id k=c.k",
    "select sum(w.k) over w s, f() over (v order by arr) r from silver.c w window w as (partition by day), v as (w)": (
        "r<c.arr r<c.day s<c.day s<c.k"
    ),
    "select id from silver.b except select k from silver.c union select price from silver.a": "id=a.price id=b.id",
    "select struct(*) s, count(b.*) n, hash(1, b.*) h, count(*) c from silver.b b": (
        "c:constant h<b.id h<b.qty n:constant s<b.id s<b.qty"
    ),
    "select to_json(struct(*)) j from (select `x.y` from silver.a), silver.u": "j<a.x.y j<u.*?",
    "select k + interval qty day a, k + interval (id + 1) month b from silver.b, silver.c": (
        "a<b.qty a<c.k b<b.id b<c.k"
    ),
    "select date_trunc('month', day) a, last_day(k, month) b, array[k] c, rowid d from silver.c": (
        "a<c.day b<c.k c<c.k d:constant"
    ),
    "select convert(varchar, date) a, convert(k, char) b from silver.u": "a<u.date? b<u.k?",
    "select max(qty) keep (dense_rank first order by id) m from silver.b": "m<b.id m<b.qty",
    "select * from silver.broken": "*=broken.*?",
    "drop table gold.t": "",
}

# Maps SQL text to (columns used in filter and join conditions, join key pairs).
CONDITION_CASES = {
    "select 1 from silver.a a left join silver.b b on b.id = a.id and qty > 0, gold.c where a.price = 1 group by k": (
        "filter:a.price join:a.id join:b.id join:b.qty",
        "a.id=b.id",
    ),
    "select 1 from silver.a a, silver.b b where (price = qty or a.id >= b.id) and a.id + 1 = b.id and a.id = price": (
        "filter:a.id filter:a.price filter:b.id filter:b.qty",
        "a.price=b.qty",
    ),
    "with c as (select id k, qty * 2 n from silver.b) select * from c join silver.a on k = id and n = price": (
        "join:a.id join:a.price join:b.id join:b.qty",
        "a.id=b.id",
    ),
    "select 1 from silver.a a where not exists (select * from silver.b b where b.id = a.price)": (
        "filter:a.price filter:b.id",
        "a.price=b.id",
    ),
    "select 1 from silver.a where ship.zip in (select qty from silver.b) and true = id": (
        "filter:a.id filter:a.ship filter:b.qty",
        "",
    ),
    "merge into silver.a t using silver.b s on t.id = s.gone when matched then update set price = qty": (
        "join:a.id join:b.gone?",
        "a.id=b.gone?",
    ),
    "select distinct on (price) 1 from silver.a join silver.b using (id)": (
        "join:a.id join:b.id",
        "a.id=b.id",
    ),
    "select 1 from silver.a natural join silver.b join silver.u using (qty)": (
        "join:a.id join:b.id join:b.qty join:u.qty?",
        "a.id=b.id b.qty=u.qty?",
    ),
    "select 1 from silver.c where exists (select 1 from silver.b where qty <=> email)": (
        "filter:b.qty filter:c.email",
        "b.qty=c.email",
    ),
    "select sum(qty) as total from silver.b group by id having total > 0": (
        "filter:b.qty",
        "",
    ),
    "update silver.b set qty = id where qty is null": ("filter:b.qty", ""),
    "select * from gold.pos minus (select * from silver.b)": (
        "filter:b.id filter:b.qty",
        "",
    ),
    "insert into silver.a replace where price > 0 select k from silver.c": (
        "filter:a.price",
        "",
    ),
    "insert into silver.b select k, day from silver.c on duplicate key update qty = 1": (
        "",
        "",
    ),
    "select 1 from silver.b b, silver.c c where b.id = c.k(+) and qty is not unknown": (
        "filter:b.id filter:b.qty filter:c.k",
        "b.id=c.k",
    ),
    "merge into silver.a using silver.c on true when matched and k > price then update set id = day": (
        "filter:a.price filter:c.k",
        "",
    ),
    "select 1 from silver.c start with email is null connect by nocycle prior k < day and level < 9": (
        "filter:c.day filter:c.email filter:c.k",
        "",
    ),
    "select id from silver.a -- where price = 1": ("", ""),
    None: ("", ""),
}


def create_numbered_scripts_df(spark, sql_texts):
    return make_df(
        spark,
        "scripts",
        [(str(index), "gold", sql, None, None) for index, sql in enumerate(sql_texts)],
    )


def test_parsed_sample_lake_lineage_mostly_matches_catalog(spark, snapshot):
    reads_df = quality.parsed_table_lineage(spark, snapshot).filter("role = 'read'")
    verdict_counts = dict(collect_sorted(reads_df.groupBy("verdict").count()))
    assert verdict_counts["agreed"] > 0.85 * sum(verdict_counts.values())
    lineage_df = columns.column_expression_lineage(spark, snapshot).filter(
        "source RLIKE '^(bronze|silver|gold)[.]'"
    )
    assert lineage_df.selectExpr("avg(int(in_catalog))").first()[0] > 0.9
