SELECT business_id, tag_count, known_count,
       v[1] AS sum_0, v[2] AS sum_1, v[3] AS sum_2, v[4] AS sum_3, v[5] AS sum_4, v[6] AS sum_5,
       v[7] AS sum_6, v[8] AS sum_7, v[9] AS sum_8, v[10] AS sum_9, v[11] AS sum_10,
       v[12] AS sum_11, v[13] AS sum_12, v[14] AS sum_13, v[15] AS sum_14, v[16] AS sum_15,
       v[17] AS sum_16, v[18] AS sum_17, v[19] AS sum_18, v[20] AS sum_19, v[21] AS sum_20,
       v[22] AS sum_21, v[23] AS sum_22, v[24] AS sum_23, v[25] AS sum_24, v[26] AS sum_25,
       v[27] AS sum_26, v[28] AS sum_27, v[29] AS sum_28, v[30] AS sum_29, v[31] AS sum_30,
       v[32] AS sum_31, v[33] AS sum_32, v[34] AS sum_33, v[35] AS sum_34, v[36] AS sum_35,
       v[37] AS sum_36, v[38] AS sum_37, v[39] AS sum_38, v[40] AS sum_39, v[41] AS sum_40,
       v[42] AS sum_41, v[43] AS sum_42, v[44] AS sum_43, v[45] AS sum_44, v[46] AS sum_45,
       v[47] AS sum_46, v[48] AS sum_47, v[49] AS sum_48, v[50] AS sum_49
FROM (
    SELECT business_id, tag_count, known_count, list(entry ORDER BY dim) AS v
    FROM (${summed_entries}) GROUP BY ALL
)
