-- The counts behind the base quality rules, and their verdict.
with split as (
    select
        row_number() over () as number,
        doc_id,
        coalesce(text, '') as body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') as words,
        list_filter(
            string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
        ) as lines
    from documents
),
placed as (
    select number, unnest(words) as word, generate_subscripts(words, 1) as place from split
),
windows as (
    select
        number,
        place,
        word || ' ' || lead(word, 1) over ahead || ' ' || lead(word, 2) over ahead as three
    from placed
    window ahead as (partition by number order by place)
),
covered as (
    select number, unnest([place, place + 1, place + 2]) as place
    from windows
    where three is not null
    qualify count(*) over (partition by number, three) > 1
),
repeats as (select number, count(distinct place) as repeated from covered group by number)
select
    doc_id,
    len(words) as n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) as word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) as n_symbols,
    len(lines) - len(list_distinct(lines)) as n_dup_lines,
    coalesce(repeated, 0) as n_repeat_words,
    n_words < 50 or 100 * n_repeat_words > 50 * n_words as base_failed
from split
left join repeats using (number)
