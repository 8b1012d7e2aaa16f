-- The shortest and longest completed pass that earns each rule.
SELECT *
FROM (VALUES ('pass_cmp_40p', 40, NULL), ('pass_td_40p', 40, NULL), ('pass_td_50p', 50, NULL),
             ('rec_0_4', 0, 4), ('rec_5_9', 5, 9), ('rec_10_19', 10, 19), ('rec_20_29', 20, 29),
             ('rec_30_39', 30, 39), ('rec_40p', 40, NULL), ('rec_td_40p', 40, NULL),
             ('rec_td_50p', 50, NULL)) AS rules (rule, shortest, longest)
