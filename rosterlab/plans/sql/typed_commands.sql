-- Distinct commands with their verb and the name they search for, if any.
SELECT DISTINCT *, lower(command) AS verb,
       nullif(lower(trim(regexp_replace(name_text, '[\t-\r\x{85}\pZ]+', ' ', 'g'))), '')
           AS search_text
FROM session_commands
