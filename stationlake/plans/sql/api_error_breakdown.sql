-- Recorded answers per attempt number and outcome class.
SELECT attempt,
       CASE WHEN status IS NULL THEN 'no_response'
            WHEN status = 200 AND body IS NOT NULL AND json_valid(body) THEN 'ok'
            WHEN status = 200 THEN 'bad_body'
            ELSE CAST(status AS VARCHAR) END AS answer_class,
       count(*) AS answers
FROM api_responses GROUP BY 1, 2
