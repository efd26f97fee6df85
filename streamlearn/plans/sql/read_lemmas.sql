-- One (form, lemma) per distinct form; the smallest lemma wins for repeated forms.
WITH lines AS (
  SELECT line FROM lemmas WHERE line IS NOT NULL AND strpos(line, '->') > 0
), parsed AS (
  SELECT regexp_replace(split_part(line, '->', 1), '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS lemma,
         unnest(string_split(substr(line, strpos(line, '->') + 2), chr(9))) AS raw_form
  FROM lines
), forms AS (
  SELECT lemma, regexp_replace(raw_form, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g') AS form FROM parsed
)
SELECT form, min(lemma) AS lemma
FROM forms
WHERE lemma <> '' AND form <> ''
GROUP BY form
