-- Chain flag of every distinct title: folded upper-case brand substring, no exception term.
WITH t AS (SELECT DISTINCT title FROM feed_records WHERE title IS NOT NULL)
SELECT title,
       EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocab = 'chain'
               AND contains(upper(strip_accents(t.title)), upper(strip_accents(v.term))))
       AND NOT EXISTS (SELECT 1 FROM vocab_terms v WHERE v.vocab = 'chain_exception'
               AND contains(lower(t.title), lower(v.term))) AS is_chain
FROM t
