SELECT id, first_name,
       trim(regexp_replace(concat_ws(' ',
           CASE WHEN trim(suffix) <> '' THEN suffix END,
           CASE WHEN trim(first_name) <> '' THEN first_name END,
           CASE WHEN trim(middle_name) <> '' THEN middle_name END,
           CASE WHEN trim(last_name) <> '' THEN last_name END,
           CASE WHEN trim(gen_suffix) <> '' THEN gen_suffix END), '\s+', ' ', 'g')) AS display_name
FROM people
