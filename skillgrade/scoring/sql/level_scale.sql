-- The label of each level when a rater gave it and when it was computed.
SELECT *
FROM (VALUES (0, 'No evidenciado', 'Pre novato'),
             (1, 'Novato', 'Novato'),
             (2, 'Principiante avanzado', 'Principiante avanzado'),
             (3, 'Competente', 'Competente'),
             (4, 'Proficiente', 'Proficiente'),
             (5, 'Master', 'Master')) AS scale(n_nivel, rated, computed)
