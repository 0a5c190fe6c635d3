-- What each domain level asks of a counter: all or a share of the role's core or complementary
-- capabilities, or several ratings whatever the role.
SELECT *
FROM (VALUES (1, 'my2_core', 'share of cores'),
             (2, 'my2_core', 'all cores'),
             (2, 'my3_core', 'share of cores'),
             (3, 'my3_core', 'all cores'),
             (3, 'my2_complementaria', 'share of complementaries'),
             (4, 'my4_core', 'all cores'),
             (4, 'my4_complementaria', 'several'),
             (5, 'my4_core', 'all cores'),
             (5, 'my5_core', 'several'),
             (5, 'my5_complementaria', 'several')) AS rungs(rung, counter, asks)
