"""Table names and type codes of the lesson data model.

These values must equal those the classroom system writes into its dumps.
"""

PREFIX = "tb_tech_"

# Sign-in table; its presence in a dump line is the sign-in gate.
LOGIN = "tb_tech_student_login_record"

# Tables where a teacher issues interactions.
ISSUE_TABLES = (
    "tb_tech_interact",
    "tb_tech_group_interact",
    "tb_tech_investigation",
    "tb_tech_practise",
    "tb_tech_before_class_investig",
)

# Tables where students reply to issued interactions (issue table + "_reply").
REPLY_TABLES = tuple(t + "_reply" for t in ISSUE_TABLES)

# Reply tables whose type is assigned by the table, whatever the row carries.
EVALUATE = "tb_tech_evaluate"
GROUP_CONTRIBUTION = "tb_tech_group_contribution"
GROUP_EVALUATE = "tb_tech_group_evaluate"
EVALUATE_TYPE = 111
GROUP_TYPE = 411

QUESTION = "tb_tech_question"
PRACTISE_REPLY = "tb_tech_practise_reply"
PRACTISE_CORRECT = "tb_tech_practise_correct"
POLL_REPLY = "tb_tech_before_class_investig_reply"
OVERCLASS = "tb_tech_overclass"
PERCEPTION = "tb_tech_perception"
PERSONAL_DEVELOPMENT = "tb_tech_personal_development"
EXAM = "tb_tech_exam"
EXAM_REPLY = "tb_tech_exam_reply"

# All 21 table names the jobs read.
KNOWN_TABLES = (
    LOGIN,
    *ISSUE_TABLES,
    *REPLY_TABLES,
    EVALUATE,
    GROUP_CONTRIBUTION,
    GROUP_EVALUATE,
    QUESTION,
    PRACTISE_CORRECT,
    OVERCLASS,
    PERCEPTION,
    PERSONAL_DEVELOPMENT,
    EXAM,
    EXAM_REPLY,
)

# Interaction types that count as issued interactions and as replies.
COUNTED_TYPES = (102, 103, 111, 201, 202, 203, 205, 301, 302, 303, 304, 305, 311, 402, 411)

# Question types: 301 single choice, 302 multiple choice, 303 matching,
# 304 true/false (objective), 305 subjective.
QUESTION_TYPES = (301, 302, 303, 304, 305)
OBJECTIVE_TYPES = (301, 302, 303, 304)
SUBJECTIVE_TYPE = 305
CHOICE_TYPES = (301, 302, 304)
MATCHING_TYPE = 303
PAPER_TEST_TYPE = 311

# Preview and review polls, with the answer text that means "yes".
PREVIEW_POLL = 202
REVIEW_POLL = 203
PREVIEW_YES = "预习了"
REVIEW_YES = "复习了"

# Exam replies of types 601-607 are folded into one exam type.
EXAM_REPLY_TYPES = (601, 607)
EXAM_TYPE = 600

VALID_SUBMISSION = 1
UNMARKED_SCORE = -1.0
