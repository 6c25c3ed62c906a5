-- Each document's score under the word unigram model of the training folds.
with recursive checksum (digits, step, crc) as (
    -- CRC-32, one bit at a time.
    select distinct doc_id::varchar, 0, 4294967295::bigint from documents where doc_id is not null
    union all
    select
        digits,
        step + 1,
        xor(crc >> 1, (xor(crc, ascii(digits[step // 8 + 1]) >> (step % 8)) & 1) * 3988292384)
    from checksum
    where step < 8 * length(digits)
),
folds as (
    select digits::bigint as doc_id, xor(crc, 4294967295) % 10 as fold
    from checksum
    where step = 8 * length(digits)
),
texts as (
    select
        row_number() over () as number,
        doc_id,
        fold is not distinct from 0 as held_out,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            as body
    from documents
    left join folds using (doc_id)
),
tokens as materialized (
    select
        number,
        doc_id,
        held_out,
        unnest(list_append(regexp_extract_all(body, '[^\x20\x09-\x0D]+'), '')) as token
    from texts
),
counts as (select token, count(*) as uses from tokens where not held_out group by token)
select
    doc_id,
    held_out,
    count(*) as n_tokens,
    count(uses) as n_known,
    (select coalesce(sum(uses), 0)::bigint from counts) as train_tokens,
    sum(log10(coalesce(uses, 0) + 0.1))
        - count(*) * (select log10(coalesce(sum(uses), 0) + 0.1 * (count(*) + 1)) from counts)
        as base_score
from tokens
left join counts using (token)
group by number, doc_id, held_out
