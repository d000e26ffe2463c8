-- The segment of every pair of scores: one line per combined score, with recency scores 1 to 5 across.
SELECT mf_score, generate_subscripts(labels, 1) AS r_score, unnest(labels) AS label
FROM (VALUES
    (5, ['03-Nicht zu verlieren', '02-Treue Kunden', '02-Treue Kunden', '01-Champions', '01-Champions']),
    (4, ['06-Gefährdete Kunden', '02-Treue Kunden', '02-Treue Kunden', '01-Champions', '01-Champions']),
    (3, ['06-Gefährdete Kunden', '05-Brauchen Aufmerksamkeit',
         '04-Potenziell loyale Kunden', '04-Potenziell loyale Kunden', '04-Potenziell loyale Kunden']),
    (2, ['11-Schlafende Kunden', '10-Abwandernde Kunden',
         '04-Potenziell loyale Kunden', '04-Potenziell loyale Kunden', '04-Potenziell loyale Kunden']),
    (1, ['12-Verlorene Kunden', '09-Vielversprechende Kunden', '09-Vielversprechende Kunden',
         '08-Reaktivierte Kunden', '08-Reaktivierte Kunden'])
) AS grid(mf_score, labels)
