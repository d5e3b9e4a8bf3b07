-- The entries of a vector `v`, as a select list.
v[1] AS category_0, v[2] AS category_1, v[3] AS category_2, v[4] AS category_3, v[5] AS category_4,
v[6] AS category_5, v[7] AS category_6, v[8] AS category_7, v[9] AS category_8,
v[10] AS category_9, v[11] AS category_10, v[12] AS category_11, v[13] AS category_12,
v[14] AS category_13, v[15] AS category_14, v[16] AS category_15, v[17] AS category_16,
v[18] AS category_17, v[19] AS category_18, v[20] AS category_19, v[21] AS category_20,
v[22] AS category_21, v[23] AS category_22, v[24] AS category_23, v[25] AS category_24,
v[26] AS category_25, v[27] AS category_26, v[28] AS category_27, v[29] AS category_28,
v[30] AS category_29, v[31] AS category_30, v[32] AS category_31, v[33] AS category_32,
v[34] AS category_33, v[35] AS category_34, v[36] AS category_35, v[37] AS category_36,
v[38] AS category_37, v[39] AS category_38, v[40] AS category_39, v[41] AS category_40,
v[42] AS category_41, v[43] AS category_42, v[44] AS category_43, v[45] AS category_44,
v[46] AS category_45, v[47] AS category_46, v[48] AS category_47, v[49] AS category_48,
v[50] AS category_49
