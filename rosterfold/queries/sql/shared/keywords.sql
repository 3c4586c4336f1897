-- The job categories in order of precedence, and the substrings that select each.
SELECT precedence, label, unnest(string_split(words, '|')) AS keyword
FROM (VALUES
    (1, 'Software Engineering', 'software|engineer|developer|swe|backend|frontend|full stack|fullstack'),
    (2, 'Data Science', 'data scien|machine learning|ml engineer|data analyst|analytics'),
    (3, 'Product Management', 'product manag|product lead|product owner'),
    (4, 'Design', 'design|ux|ui|creative'),
    (5, 'Sales', 'sales|account exec|business develop|bdr'),
    (6, 'Marketing', 'marketing|growth|brand|content'),
    (7, 'Finance', 'finance|accounting|fp&a|controller'),
    (8, 'Human Resources', 'hr |human resources|recruiter|talent|people ops'),
    (9, 'Operations', 'operations|ops manager|logistics|supply chain'),
    (10, 'Executive', 'ceo|cto|cfo|coo|founder|co-founder|vp |vice president|director|head of')
) AS rules(precedence, label, words)
