"""A character-by-character shell tokenizer."""

import re

SEPARATORS = ";&|()"


class UnterminatedError(Exception):
    """Raised when the input ends inside a quoted string or command substitution."""


class ShellTokenizer:
    def __init__(self, text, substitutions=True):
        self.text = text
        self.at = 0
        self.substitutions = substitutions

    def peek(self):
        return self.text[self.at : self.at + 1]

    def take(self):
        if not self.peek():
            raise UnterminatedError
        self.at += 1
        return self.text[self.at - 1]

    def skip(self, pattern):
        match = re.compile(pattern).match(self.text, self.at)
        self.at = match.end() if match else self.at
        return bool(match)

    def at_substitution(self):
        return self.substitutions and self.text.startswith(("$(", "`"), self.at)

    def substitution(self):
        start = self.at
        if self.take() == "`":
            while (char := self.take()) != "`":
                if char == "\\":
                    self.take()
        else:
            self.parentheses()
        return self.text[start : self.at]

    def parentheses(self):
        self.take()
        while self.peek() != ")":
            if self.peek() == "(":
                self.parentheses()
            else:
                self.piece()
        self.take()

    def piece(self):
        if self.at_substitution():
            return self.substitution()
        char, value = self.take(), ""
        if char == "\\":
            return self.take() if self.peek() else char
        if char not in "'\"":
            return char
        while self.peek() != char:
            if char == '"' and self.at_substitution():
                value += self.substitution()
                continue
            if char == '"':
                self.skip(r'\\(?=[$`"\\])')
            value += self.take()
        self.take()
        return value

    def word(self, delimiters):
        value = ""
        while self.peek() and self.peek() not in delimiters:
            value += self.piece()
        return value


def split_words(text):
    tokenizer = ShellTokenizer(text, substitutions=False)
    words = []
    try:
        while tokenizer.skip(r"[ \t]*") and tokenizer.peek():
            words.append(tokenizer.word(" \t"))
    except UnterminatedError:
        return []
    return words


def split_commands(text):
    tokenizer = ShellTokenizer(text)
    commands = [[]]
    is_redirect_target = False
    try:
        while tokenizer.skip(r"[ \t]*") and tokenizer.peek() not in ("", "#"):
            if tokenizer.skip(r"&?[<>]+&?"):
                is_redirect_target = True
                continue
            if tokenizer.peek() in SEPARATORS:
                tokenizer.take()
                commands.append([])
            else:
                word = tokenizer.word(" \t<>" + SEPARATORS)
                is_file_descriptor = re.fullmatch(
                    "[0-9]+", word
                ) and tokenizer.peek() in ("<", ">")
                is_keyword = not commands[-1] and word in ("then", "do", "else")
                if not (is_redirect_target or is_file_descriptor or is_keyword):
                    commands[-1].append(word)
            is_redirect_target = False
    except UnterminatedError:
        return []
    return [words for words in commands if words]
