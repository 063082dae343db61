-- Distances between the sources of each language and their telling terms, by listing every source with every term.
with docs as (
    select row_number() over () as n, coalesce(lang, '') as lang, coalesce(source, '') as source,
           regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') as terms
    from documents
),
sources as (select distinct lang, source from docs),
words as (select n, lang, source, unnest(terms) as term from docs),
kept as (select lang, term, count(*) as n from words group by lang, term having count(distinct words.n) >= 30),
counts as (select lang, source, term, count(*) as n from words group by lang, source, term),
entries as (
    select s.lang, s.source, k.term, coalesce(c.n, 0) as n, k.n as lang_n
    from sources s join kept k using (lang) left join counts c using (lang, source, term)
),
totals as (
    select *, sum(n) over (partition by lang, source) as total, sum(lang_n) over (partition by lang, source) as lang_total,
           count(*) over (partition by lang, source) as terms
    from entries
),
shares as (
    select lang, source, term, n, 1 + (1000000000::hugeint * (n + 5)) // (total + 5 * terms) as p,
           1 + (1000000000::hugeint * (lang_n + 5)) // (lang_total + 5 * terms) as q
    from totals
),
found as (
    select a.lang, a.source, 'pair' as part, b.source as item, coalesce(sum(abs(p.p - q.p)), 0)::bigint as value
    from sources a join sources b on a.lang = b.lang and a.source <> b.source
    left join shares p on p.lang = a.lang and p.source = a.source
    left join shares q on q.lang = b.lang and q.source = b.source and q.term = p.term
    group by all
    union all
    select lang, source, 'term', term, (p - q)::bigint from shares where n > 0 and p > q
)
select lang, source, part, item, value, row_number() over (partition by lang, source, part order by value desc, item)::int as rank
from found
qualify part = 'pair' or rank <= 50
