, core_groups AS (SELECT * FROM (VALUES ('2-4', 1, 2, 4), ('5-8', 2, 5, 8), ('6-15', 3, 6, 15), ('16', 4, 16, 16),
    ('17-27', 5, 17, 27), ('28', 6, 28, 28), ('32', 7, 32, 32), ('36', 8, 36, 36)) t(cpu_group, group_order, lo, hi))
